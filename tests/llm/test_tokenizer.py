import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlens.llm.merge_automaton import ACCEPT, MergeAutomaton
from marketlens.llm.queries import PACKING_VOCABULARY, WORD_VOCABULARY
from marketlens.llm.tokenizer import (
    AutomatonTokenizer,
    decode,
    encode,
    encode_and_decode,
    tokenizer_path,
)
from tests.llm.made_up import create_documents_df, edge_case_rows, drop_null_ids
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"aS1!.'éÉΣİß²日😀 \n\t\0\x1c\x85\xa0\u0301\u180e\u2003\u200b\u3000\ufeff",
    *(
        "aa",
        "  ",
        "'s",
        "'ll",
        "'re",
        "23",
        "the",
        "<|",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@pytest.fixture(scope="module", params=[PACKING_VOCABULARY, WORD_VOCABULARY])
def both(request):
    path = tokenizer_path(request.param)
    return AutomatonTokenizer.load(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    ids = pa.concat_batches(list(tokenizer.encode_batches([batch])))["ids"]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert ids.to_pylist() == expected
    assert tokenizer.decode_lists(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def apply_merges_sequentially(tokens, merges):
    for left, right, merged_id in merges:
        merged_tokens = []
        for token in tokens:
            if merged_tokens[-1:] == [left] and token == right:
                merged_tokens[-1] = merged_id
            else:
                merged_tokens.append(token)
        tokens = merged_tokens
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    merges = [
        (rng.randrange(min(merged_id, 9)), rng.randrange(min(merged_id, 9)), merged_id)
        for merged_id in range(2, 40)
    ]
    words = [rng.choices([0, 1], k=length) for length in [*range(1, 60), 900]]
    automaton = MergeAutomaton.compile(merges, 40)
    tokens, offsets = automaton.encode(
        np.concatenate(words), np.array([len(word) for word in words])
    )
    for word, word_tokens in zip(words, np.split(tokens, offsets[1:-1])):
        assert word_tokens.tolist() == apply_merges_sequentially(word, merges)
        assert (automaton.step(word_tokens[:-1], word_tokens[1:]) == ACCEPT).all()


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="before any merge uses it"):
        MergeAutomaton.compile([(3, 0, 2), (0, 1, 3)], 4)


def test_matches_reference_on_edge_case_texts(both):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(10_000)
    ]
    assert_matches_reference_tokenizer(
        both, [*texts, "a" * 3001, " " * 2000, "ab" * 900, "=" * 5000]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_matches_reference_on_arbitrary_unicode(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_matches_reference_on_edge_case_rows(spark, both):
    tokenizer, reference = both
    encoded = [
        (doc_id, reference.encode(text, add_special_tokens=False).ids)
        for doc_id, text in drop_null_ids(edge_case_rows())
    ]
    expected = sorted(
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    )
    assert (
        collect_sorted_rows(
            encode_and_decode(create_documents_df(spark, edge_case_rows()), tokenizer)
        )
        == expected
    )


def test_byte_level_round_trip_is_lossless(spark, byte_tokenizer):
    encoded_df = encode(create_documents_df(spark, edge_case_rows()), byte_tokenizer)
    assert collect_sorted_rows(decode(encoded_df, byte_tokenizer)) == sorted(
        drop_null_ids(edge_case_rows())
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, byte_tokenizer):
    token_ids_df = spark.createDataFrame(
        [(1, None), (2, [0, None, -4, 99_999, 1]), (3, [127])],
        "doc_id int, ids array<int>",
    )
    assert collect_sorted_rows(decode(token_ids_df, byte_tokenizer)) == [
        (1, ""),
        (2, '!"'),
        (3, "\ufffd"),
    ]


def test_empty_table(spark, byte_tokenizer):
    assert (
        encode_and_decode(create_documents_df(spark, []), byte_tokenizer).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    unsupported_config = json.loads(
        Path(tokenizer_path(PACKING_VOCABULARY)).read_text()
    ) | {"normalizer": {"type": "NFKC"}}
    (tmp_path / "changed.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="normalizer"):
        AutomatonTokenizer.load(str(tmp_path / "changed.json"))
