import hashlib
import random

import numpy as np
import pytest

from marketlens.llm.exact_dedup import RECORD_DTYPE, exact_duplicates, merge_runs
from tests.llm.made_up import (
    ascii_lower,
    create_documents_df,
    edge_case_rows,
    drop_null_ids,
)
from tests.support import collect_sorted_rows, settings


def expected_rows(rows, select_canonical_id, normalize):
    ids_by_text = {}
    for doc_id, text in drop_null_ids(rows):
        ids_by_text.setdefault(normalize(text), []).append(doc_id)
    return sorted(
        (
            doc_id,
            select_canonical_id(ids),
            len(ids),
            doc_id == select_canonical_id(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


@pytest.mark.parametrize(
    ("stays", "choose", "fold"), [("smallest", min, str), ("largest", max, ascii_lower)]
)
def test_edge_case_rows(spark, stays, choose, fold):
    result_df = exact_duplicates(
        create_documents_df(spark, edge_case_rows()),
        stays,
        ignore_ascii_case=fold is ascii_lower,
    )
    assert collect_sorted_rows(result_df) == expected_rows(
        edge_case_rows(), choose, fold
    )


@pytest.mark.parametrize("fan_in", [2, 8])
def test_finds_duplicates_across_multiple_shuffle_rounds(spark, fan_in):
    rng = random.Random(0)
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else str(rng.randrange(700)))
        for doc_id in range(3000)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        actual = collect_sorted_rows(
            exact_duplicates(
                create_documents_df(spark, rows, partitions=9), fan_in=fan_in
            )
        )
    assert actual == expected_rows(rows, min, str)


def test_hash_collisions_that_fail_verification_are_not_merged():
    digest = b"d" * 32
    runs = [
        np.array(
            [(digest + b"check-a\0", 5, 1), (digest + b"check-b\0", 9, 2)], RECORD_DTYPE
        ),
        np.array([(digest + b"check-b\0", 7, 1)], RECORD_DTYPE),
    ]
    assert merge_runs(runs)[["rank", "copies"]].tolist() == [(5, 1), (7, 3)]


def test_empty_table(spark):
    assert exact_duplicates(create_documents_df(spark, [])).collect() == []
