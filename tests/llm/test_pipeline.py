import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.llm.queries import PACKING_VOCABULARY
from marketlens.llm.scratch import keep
from marketlens.llm.tokenizer import tokenizer_path
from tests.llm.made_up import create_documents_df, edge_case_rows, random_text
from tests.llm.test_toxicity import make_labelled_rows
from tests.support import collect_sorted_rows


def write_data_dir(spark, data_dir, rows):
    documents_df = create_documents_df(spark, rows).selectExpr(
        "*", "cast(length(text) AS bigint) AS n_chars"
    )
    documents_df.write.parquet(str(data_dir / "documents.parquet"))
    labels = [{"doc_id": row[0], "toxic": row[2]} for row in rows if len(row) > 2]
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(pa.Table.from_pylist(labels, schema), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(5)
    article = random_text(rng, 300)
    passage = random_text(rng, 51, longest=3)
    phrase = random_text(rng, 40)
    labelled_rows = make_labelled_rows(0, 200)
    injected_rows = [
        # "snarfwit" is a synthetic toxic term.
        (10, f"{random_text(rng, 900)} snarfwit"),
        (11, article),
        (12, article.replace("ba", "BA")),
        (13, f"{article} and more"),
        (14, f"First:{passage}!"),
        (15, f"Second;{passage}?"),
        (16, f"{phrase}, {random_text(rng, 40)}"),
        (17, f"{phrase}; {random_text(rng, 40)}"),
    ]
    injected_rows[4:6] = [
        (doc_id, f"{text} {random_text(rng, 40)}")
        for doc_id, text in injected_rows[4:6]
    ]
    data_dir = write_data_dir(
        spark, tmp_path, [*labelled_rows, *injected_rows, *edge_case_rows()]
    )
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids_by_stage = [
        {10, *(row[0] for row in labelled_rows if row[2])},
        {None, 2, 5, 12},
        {13},
        set(),
    ]

    for (_, stage), expected in zip(
        corpus_pipeline.PIPELINE_STAGES, dropped_ids_by_stage
    ):
        before, output_df = dict(
            collect_sorted_rows(documents_df, "doc_id", "text")
        ), keep(stage(spark, documents_df, data_dir))
        after = dict(collect_sorted_rows(output_df, "doc_id", "text"))
        assert (
            output_df.dtypes == documents_df.dtypes
            and before.keys() - after.keys() == expected
        )
        documents_df = output_df
    assert after == {
        doc_id: text and text.replace(passage, "") for doc_id, text in before.items()
    }
    assert (
        documents_df.count() == len(after)
        and documents_df.filter("n_chars != length(text)").isEmpty()
    )

    hf_tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_VOCABULARY))
    token_bytes = dict.fromkeys(after, b"")
    for doc_id, _, ids in collect_sorted_rows(
        corpus_pipeline.PIPELINE_STAGES[-1][1](spark, documents_df, data_dir),
        "doc_id",
        "start",
        "ids",
    ):
        token_bytes[doc_id] += ids
    decoded = {
        doc_id: hf_tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in token_bytes.items()
    }
    assert decoded == {doc_id: text or "" for doc_id, text in after.items()}


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "Same."), (2, "same.")], [(1, 0, 0)])]
)
def test_pipeline_handles_empty_and_tiny_datasets(spark, tmp_path, rows, expected):
    packed_df = corpus_pipeline.run_pipeline(
        spark, write_data_dir(spark, tmp_path, rows)
    )
    assert collect_sorted_rows(packed_df, "doc_id", "sequence_id", "offset") == expected
