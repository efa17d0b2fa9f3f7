"""Helpers for reading corpus tables and normalising them to the schema the operators expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from marketlens.runtime import with_broadcast_hint


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def select_texts(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and replacing null text with an empty string."""
    return documents.filter(col(id_column).isNotNull()).select(
        col(id_column).cast("bigint").alias("doc_id"),
        null_to_empty(col(text_column)).alias("text"),
    )


def null_to_empty(text: Column) -> Column:
    return coalesce(text.cast("string"), lit(""))


def assign_fold(num_folds: int, id_column: str = "doc_id") -> Column:
    """Assign a fold that is reproducible in any system: the CRC-32 of the id as a string, modulo `num_folds`."""
    return crc32(col(id_column).cast("string")) % num_folds


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash, returning their `text` and a 0/1 `label`.

    Null labels are ignored. Documents are deduplicated by id, and conflicting labels resolve to 1.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col(label_column).isNotNull())
        .groupBy("doc_id")
        .agg(F.max((col(label_column).cast("int") > 0).cast("int")).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        select_texts(documents)
        .join(with_broadcast_hint(sampled_labels, max_rows), "doc_id")
        .dropDuplicates(["doc_id"])
    )
