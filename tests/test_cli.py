import pytest

from marketlens import cli
from tests.marketplace import generate_marketplace, write_rows


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "-dir" in capsys.readouterr().out


def test_show_looks_up_exported_order(odd_dir, tmp_path, capsys):
    assert (
        cli.main(
            ["export-deliveries", "--data-dir", odd_dir, "--output-dir", str(tmp_path)]
        )
        == 0
    )
    order_id = capsys.readouterr().out.splitlines()[3].split("|")[1].strip()
    assert (
        cli.main(
            [
                "show",
                "--output-dir",
                str(tmp_path),
                "--table",
                "delivery_data",
                "--lookup",
                order_id,
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count(f"|{order_id} ") == 1


def test_stream_processes_available_files_then_stops(tmp_path):
    (tmp_path / "in").mkdir()
    write_rows(
        tmp_path / "in/orders.parquet",
        "market_orders",
        generate_marketplace()["market_orders"],
    )
    assert (
        cli.main(
            [
                "follow-monthly-volume",
                "--folder",
                str(tmp_path / "in"),
                "--output-dir",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert (tmp_path / "live_monthly_volume_progress/commits/0").exists()


def test_missing_columns_fail_job_before_writing_output(spark, tmp_path, capsys):
    spark.range(1).write.parquet(str(tmp_path / "market_orders.parquet"))
    assert (
        cli.main(
            [
                "churn",
                "--data-dir",
                str(tmp_path),
                "--output-dir",
                str(tmp_path / "out"),
                "--folds",
                "3",
            ]
        )
        == 1
    )
    assert (
        "market_orders lacks the required columns: order_id" in capsys.readouterr().err
    )
    assert not (tmp_path / "out").exists()
