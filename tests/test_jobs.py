"""End-to-end job tests, from raw tables to written output."""

from dataclasses import replace

import numpy as np
import pytest

from marketlens.ml.experiment import Split
from marketlens.ml.lineups import build_classifiers
from marketlens.plans.churn.datasets import churn_split
from marketlens.plans.churn.models import (
    churn_logistic_regression,
    churn_pca_comparison,
    churn_without_recency,
)
from marketlens.plans.recommendation.datasets import purchase_history
from tests.support import to_indexed_pandas, collect_sorted_rows

TWO_FOLDS = Split(folds=2)


def fast_classifiers():
    return {name: build_classifiers()[name] for name in ("DecisionTree", "NaiveBayes")}


def test_dropping_recency_removes_label_leakage(spark, small_dir):
    assert (
        to_indexed_pandas(
            churn_without_recency(spark, small_dir, fast_classifiers()), "model"
        )["auc"]
        < 0.9
    ).all()
