import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from marketlens.llm import queries
from marketlens.llm.corpus import read_corpus_table
from marketlens.llm.tokenizer import tokenizer_path
from tests.llm.made_up import run_corpus_reference_query
from tests.llm.test_suffix_dedup import brute_force_dedup
from tests.support import assert_same_rows, collect_sorted_rows


def read_corpus_rows(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return sorted(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.exact_copies, "exact_copies"),
        (queries.near_copy_components, "near_copy_components"),
        (queries.embedding_components, "embedding_components"),
        (queries.language_model_scores, "add_one_unigram_scores"),
        (queries.url_verdicts, "url_rule_matches"),
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, query, definition):
    expected = run_corpus_reference_query(definition, medium_dir)
    assert_same_rows(query(spark, medium_dir).select(expected.column_names), expected)


def test_tokenized_documents(spark, small_dir):
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_VOCABULARY))
    expected = []
    for doc_id, text in read_corpus_rows(small_dir):
        ids = hf_tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), hf_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert (
        collect_sorted_rows(queries.tokenized_documents(spark, small_dir)) == expected
    )


def test_packed_documents(spark, small_dir):
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_VOCABULARY))
    ids = {
        doc_id: np.array([*hf_tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in read_corpus_rows(small_dir)
    }
    segments = queries.packed_documents(spark, small_dir).collect()
    assert all(
        zlib.crc32(ids[s.doc_id][s.start : s.start + s.length]) == s.ids_crc32
        for s in segments
    )
    assert max(s.sequence_id * 2048 + s.offset + s.length for s in segments) == sum(
        map(len, ids.values())
    )


def test_repeated_passages(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force_dedup(
            read_corpus_rows(small_dir), 400
        )
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, small_dir)) == expected


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, large_dir, query, label):
    predictions_df = (
        query(spark, large_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, large_dir, "labels"), "doc_id")
    )
    positive_rates = dict(predictions_df.groupBy(label).avg("predicted").collect())
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.9
