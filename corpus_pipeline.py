"""Pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, exact deduplication, near deduplication, repeated passage removal
and sequence packing. Each stage takes a Spark session, the output of the previous stage, and the
data directory. All stages except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from marketlens.llm.corpus import read_corpus_table
from marketlens.llm.exact_dedup import exact_duplicates
from marketlens.llm.jaccard_join import JaccardJoin
from marketlens.llm.packing import pack_documents
from marketlens.llm.queries import DOCUMENT_END_ID, PACKING_VOCABULARY
from marketlens.llm.scratch import ScratchStorage, keep
from marketlens.llm.suffix_dedup import remove_spans, repeated_spans
from marketlens.llm.tokenizer import AutomatonTokenizer, tokenizer_path
from marketlens.llm.toxicity import ToxicityModel

# A passage is 50 words, or roughly 300 bytes, so search with a lower byte threshold and then filter by word count.
PASSAGE_WORDS = 50
PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels table and keep documents scoring below 0.5. Null and empty texts are kept."""
    model = ToxicityModel.fit_documents(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return docs.filter(model.score_of(col("text")) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the smallest id. Null text is treated as empty.

    Duplicate rows are collapsed to one, and rows with a null id are dropped.
    """
    retained_df = exact_duplicates(docs, ignore_ascii_case=True).filter("kept")
    return _filter_by_doc_ids(docs, retained_df).dropDuplicates(["doc_id"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8) and all blank texts."""
    components = JaccardJoin(docs, shingle_words=5, threshold=0.8).components()
    return _filter_by_doc_ids(
        docs, components.filter(col("doc_id") == col("component_id"))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages and drop documents with no other content. Null texts stay null."""
    cleaned_df = remove_spans(docs, repeated_spans(docs, PASSAGE_BYTES), PASSAGE_WORDS)
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of packed 2,048-token sequences with their ids. Null or empty text yields only the end id."""
    return pack_documents(
        docs,
        AutomatonTokenizer.load(tokenizer_path(PACKING_VOCABULARY)),
        DOCUMENT_END_ID,
    )


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = PIPELINE_STAGES
    with ScratchStorage() as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep_only(stage(spark, docs, sf_dir))
        return keep(last_stage(spark, docs, sf_dir))


def _filter_by_doc_ids(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    return docs.join(
        ids := selected_df.select("doc_id"),
        docs["doc_id"] == ids["doc_id"],
        "left_semi",
    )
