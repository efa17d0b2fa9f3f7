"""Command-line interface with one subcommand per job. Options are derived from each job function's signature."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens.ml.experiment import Split
from marketlens.operators.profiling import preview
from marketlens.plans.churn.forecast import churn_forecast_job
from marketlens.plans.churn.jobs import (
    churn_prediction_job,
    churn_study_job,
    score_customers,
)
from marketlens.plans.delivery.backtest import delivery_risk_backtest
from marketlens.plans.delivery.datasets import delivery_export_job
from marketlens.plans.delivery.jobs import delivery_estimation_job
from marketlens.plans.delivery.risk import score_open_orders, train_production_model
from marketlens.plans.recommendation.backtest import recommendation_backtest
from marketlens.plans.recommendation.jobs import (
    customer_offers_job,
    offers_from_results,
    product_recommendation_job,
)
from marketlens.plans.reports.overview import workload_kpis
from marketlens.plans.upkeep.headlines import stored_headlines
from marketlens.plans.upkeep.ingest import ingest_job
from marketlens.plans.upkeep.refresh import refresh_job
from marketlens.plans.upkeep.updates import (
    customer_rfm_refresh,
    order_update_merge,
    order_update_validation,
)
from marketlens.session import build_session
from marketlens.sources.results import ResultStore
from marketlens.streaming.churn import follow_customer_churn
from marketlens.streaming.feed import FileStreamSource
from marketlens.streaming.orders import follow_monthly_volume, follow_order_state
from marketlens.streaming.risk import follow_delay_risk
from marketlens.streaming.sales import follow_product_sales


def show_result(
    spark: SparkSession, output_dir: str, table: str, lookup: str | None = None
) -> DataFrame:
    """Preview a result table ordered by its first column, or look up rows by a value in that column."""
    df = ResultStore(spark, output_dir).read(table)
    return preview(df, df.columns[0], lookup=lookup)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


COMMANDS: dict[str, Callable] = {
    "ingest": ingest_job,
    "kpis": workload_kpis,
    "churn": churn_prediction_job,
    "churn-study": churn_study_job,
    "churn-forecast": churn_forecast_job,
    "score-customers": score_customers,
    "recommendation": product_recommendation_job,
    "offers": customer_offers_job,
    "offers-for": offers_from_results,
    "backtest-offers": recommendation_backtest,
    "delivery": delivery_estimation_job,
    "backtest-delivery": delivery_risk_backtest,
    "export-deliveries": delivery_export_job,
    "train-delivery-model": train_production_model,
    "score-open-orders": score_open_orders,
    "refresh": refresh_job,
    "headlines": stored_headlines,
    "show": show_result,
    "validate-updates": order_update_validation,
    "merge-updates": order_update_merge,
    "refresh-customers": customer_rfm_refresh,
    "follow-order-state": follow_order_state,
    "follow-monthly-volume": follow_monthly_volume,
    "follow-product-sales": follow_product_sales,
    "follow-customer-churn": follow_customer_churn,
    "follow-delay-risk": follow_delay_risk,
}

# Job parameters exposed as CLI options. Defaults come from the function signatures.
_OPTIONS = {
    "data_dir": {"help": "folder of the raw tables"},
    "output_dir": {"help": "folder of results and models", "required": True},
    "file_names": {
        "nargs": "+",
        "type": _parse_key_value,
        "metavar": "TABLE=FILE",
        "help": "source files that are not named after their table",
    },
    "churn_days": {
        "type": int,
        "help": "days without a purchase after which a customer has churned",
    },
    "exclude": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "columns not to use as features",
    },
    "threshold_days": {
        "type": float,
        "help": "predicted overshoot beyond which an order is flagged",
    },
    "model": {"help": "name of the model"},
    "forest_depth": {"type": int, "help": "most levels of a tree in the random forest"},
    "landmarks": {
        "type": int,
        "help": "rows at which support-vector regression places its kernels",
    },
    "named": {
        "nargs": "+",
        "metavar": "CUSTOMER",
        "help": "ids of the customers who get offers",
    },
    "customers": {"type": int, "help": "how many of the biggest buyers get offers"},
    "n": {"type": int, "help": "offers per customer"},
    "batches": {"type": int, "help": "how many batches the updates are applied in"},
    "strict": {"action": "store_true", "help": "fail if any update is invalid"},
    "table": {"help": "name of the result table"},
    "lookup": {"help": "key to look up"},
    "seed": {"type": int, "help": "seed of splits, samples and models"},
    "test_share": {
        "type": float,
        "help": "share of the rows that is held out for testing",
    },
    "folds": {"type": int, "help": "number of cross-validation folds"},
    "folder": {"help": "folder in which the stream's Parquet files arrive"},
    "files_per_batch": {"type": int, "help": "most files read in one batch"},
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
}

# Parameters of these types are built from one CLI option per dataclass field.
_OPTION_GROUPS = (Split, FileStreamSource)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. On invalid input, print a one-line error and return exit status 1."""
    options = vars(_build_parser().parse_args(argv))
    job = COMMANDS[options["command"]]
    try:
        spark = build_session(options["master"], dict(options["conf"]))
        result = job(spark, **_build_job_arguments(job, options))
    except (ValueError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketlens", description="Marketplace analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(
        function, eval_str=True
    ).parameters.items():
        if parameter.annotation in _OPTION_GROUPS:
            _add_options(parser, parameter.annotation)
        elif name in _OPTIONS:
            default = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", **default | _OPTIONS[name]
            )


def _build_job_arguments(job: Callable, options: dict) -> dict:
    kwargs = {}
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        param_type = parameter.annotation
        if param_type in _OPTION_GROUPS:
            kwargs[name] = param_type(
                **{field.name: options[field.name] for field in fields(param_type)}
            )
        elif name in _OPTIONS:
            kwargs[name] = options[name]
    return kwargs
