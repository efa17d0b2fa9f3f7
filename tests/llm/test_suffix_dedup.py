import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm.multikey_sort import ByteRows, multikey_quicksort
from marketlens.llm.suffix_dedup import remaining_bytes, remove_spans, repeated_spans
from tests.llm.made_up import (
    create_documents_df,
    edge_case_rows,
    random_text,
    drop_null_ids,
)
from tests.support import collect_sorted_rows


def brute_force_dedup(rows, window):
    encoded_docs = [(doc_id, text.encode()) for doc_id, text in drop_null_ids(rows)]
    window_counts = Counter(
        data[start : start + window]
        for _, data in encoded_docs
        for start in range(len(data) - window + 1)
    )
    results = []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if window_counts[data[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return sorted(results)


def run_suffix_dedup(spark, rows, window, bucket_size):
    documents_df = create_documents_df(spark, rows)
    return collect_sorted_rows(
        remaining_bytes(documents_df, repeated_spans(documents_df, window, bucket_size))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é", max_size=6), min_size=1, max_size=40))
def test_multikey_quicksort_is_a_stable_sort(strings):
    order = multikey_quicksort(
        ByteRows(pa.array(strings)), np.arange(len(strings)) == 0, lambda *args: None
    )
    assert order.tolist() == sorted(
        range(len(strings)), key=lambda index: strings[index].encode()
    )


@pytest.mark.parametrize("bucket", [30_000, 7])
def test_matches_brute_force_on_shared_passages_periodic_text_and_edge_cases(
    spark, bucket
):
    rng = random.Random(0)
    passage = random_text(rng, 170)
    long_text = edge_case_rows()[-2][1]
    window_text = "".join(rng.choices("xyz", k=400))
    texts = [
        *(
            random_text(rng, 20)
            + passage[rng.randrange(500) : rng.randrange(500, 1000)]
            + random_text(rng, 20)
            for _ in range(60)
        ),
        *(
            f"<{window_text}>",
            f"[{window_text}]",
            f"({window_text[:399]})",
            window_text[:200],
            window_text[200:],
        ),
        *(
            "a" * 400,
            "b" * 401,
            "c" * 150_000,
            "start " + "de" * 500 + " end",
            "f" + random_text(rng, 20) * 9,
            "de" * 200,
        ),
        *(long_text[start : start + 900] for start in range(50_000, 66_000, 1_000)),
    ]
    rows = [*enumerate(texts, 100), *edge_case_rows()]
    assert run_suffix_dedup(spark, rows, 400, bucket) == brute_force_dedup(rows, 400)


@pytest.mark.parametrize(("window", "bucket"), [(1, 50), (15, 40), (18, 9)])
def test_finds_duplicates_when_every_prefix_spans_many_buckets(spark, window, bucket):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 70))))
        for doc_id in range(250)
    ]
    assert run_suffix_dedup(spark, rows, window, bucket) == brute_force_dedup(
        rows, window
    )


def test_remove_spans_preserves_columns_multibyte_characters_and_short_spans(spark):
    # In rows 1 and 2, the characters on each side of the repeated passage share one of their two UTF-8 bytes.
    rows = [
        (1, "xéone two three fourä1"),
        (2, "yĩone two three fourö2"),
        (3, "one two three four"),
        (4, "a-single-long-word 4"),
        (5, "a-single-long-word 5"),
        (6, None),
        (7, " "),
        (None, "one two three four"),
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = remove_spans(
        documents_df, repeated_spans(documents_df, 16), min_words=3
    )
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[-1],
        (1, "xéä1"),
        (2, "yĩö2"),
        *rows[3:-1],
    ]


def test_empty_table(spark):
    assert run_suffix_dedup(spark, [], 400, 100) == []
