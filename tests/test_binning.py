"""Tests for mapping feature values to bin codes."""

import numpy as np

from marketlens.ml.binning import Bins


def test_binary_search_runs_only_for_features_with_multiple_thresholds(monkeypatch):
    bins = Bins(
        [
            np.array(thresholds, float)
            for thresholds in ([], [0.5], [1, 2, 3], [0.5], [])
        ]
    )
    features = np.array(
        [[9, 0, 1, 0.5, 9], [0, 1, 2.5, 0, 0], [0, 0, 7, 1, 0], [np.nan] * 5]
    )
    search_calls = []
    original_searchsorted = np.searchsorted
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda *args: search_calls.append(1) or original_searchsorted(*args),
    )
    sizes, codes = bins.entries(features)
    assert list(sizes) == [0, 2, 2, 3] and list(codes) == [1, 3, 4, 5, 1, 4, 5]
    assert len(search_calls) == 1
