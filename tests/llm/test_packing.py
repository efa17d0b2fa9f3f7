import itertools
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm.hilbert import hilbert_keys
from marketlens.llm.packing import assemble_sequences, pack_documents
from marketlens.llm.queries import PACKING_VOCABULARY
from marketlens.llm.tokenizer import tokenizer_path
from tests.llm.made_up import (
    create_documents_df,
    edge_case_rows,
    random_text,
    drop_null_ids,
)
from tests.support import collect_sorted_rows, settings


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_segments_cover_each_token_once_and_fill_sequences_in_hilbert_order(
    spark, byte_tokenizer, end_id
):
    rows = [
        *edge_case_rows(),
        *((doc_id, "one of many copies") for doc_id in range(100, 200)),
    ]
    packed_df = pack_documents(
        create_documents_df(spark, rows), byte_tokenizer, end_id, sequence_length=100
    )
    segments = packed_df.orderBy("sequence_id", "offset").collect()

    global_offset, rebuilt_docs = 0, []
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(
            global_offset, 100
        ) and 0 < segment.length <= 100 - segment.offset
        global_offset += segment.length
        if segment.start == 0:
            rebuilt_docs.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        rebuilt_docs[-1][2].extend(np.frombuffer(segment.ids, "<u4").tolist())
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_VOCABULARY))
    docs_with_eos = [
        (doc_id, [*hf_tokenizer.encode(text).ids, end_id])
        for doc_id, text in drop_null_ids(rows)
    ]
    assert sorted(rebuilt_docs) == sorted(
        (doc_id, len(ids), ids) for doc_id, ids in docs_with_eos
    )
    assert [segment.curve_key for segment in segments] == sorted(
        segment.curve_key for segment in segments
    )


def test_packing_clusters_documents_by_topic_regardless_of_partitioning(
    spark, byte_tokenizer
):
    rng = random.Random(0)
    topics = [
        "river boat fish water net",
        "king queen crown castle war",
        "code data file byte disk",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 3].split(), k=200)))
        for doc_id in range(150)
    ]
    sort_cols = ["sequence_id", "offset", "doc_id"]
    layout = collect_sorted_rows(
        pack_documents(create_documents_df(spark, rows), byte_tokenizer, 1), *sort_cols
    )
    assert (
        sum(prev[2] % 3 != curr[2] % 3 for prev, curr in itertools.pairwise(layout))
        <= 10
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert (
            collect_sorted_rows(
                pack_documents(
                    create_documents_df(spark, rows[::-1], 5), byte_tokenizer, 1
                ),
                *sort_cols,
            )
            == layout
        )


@pytest.mark.parametrize(
    ("documents", "last"), [(11, [1, 1, 1, 9, 9, 9, 9, 9]), (12, [1, 1, 1, 1])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, byte_tokenizer, documents, last
):
    packed_df = pack_documents(
        create_documents_df(spark, [(n, None) for n in range(documents)]),
        byte_tokenizer,
        1,
        8,
    )
    sequences = collect_sorted_rows(
        assemble_sequences(packed_df, pad_id=9, sequence_length=8), "sequence_id", "ids"
    )
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in sequences] == [
        [1] * 8,
        last,
    ]


def test_custom_column_names_and_empty_table(spark, byte_tokenizer):
    renamed_df = spark.createDataFrame(
        [(3, random_text(random.Random(0), 5), 0)],
        "number int, body string, doc_id int",
    )
    packed_df = pack_documents(
        renamed_df, byte_tokenizer, 1, id_column="number", text_column="body"
    )
    assert collect_sorted_rows(packed_df, "doc_id") == [(3,)]
    assert (
        pack_documents(create_documents_df(spark, []), byte_tokenizer, 1).collect()
        == []
    )
