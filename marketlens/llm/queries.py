"""Queries that run each operator with its production settings on a full table from a data directory.

Large outputs such as token ids and texts are reduced to checksums so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, octet_length, sha2, size

from marketlens.llm.corpus import assign_fold, read_corpus_table
from marketlens.llm.embedding_dedup import near_duplicate_vectors
from marketlens.llm.exact_dedup import exact_duplicates
from marketlens.llm.jaccard_join import JaccardJoin
from marketlens.llm.katz import KatzModel
from marketlens.llm.packing import pack_documents
from marketlens.llm.quality import QualityModel
from marketlens.llm.suffix_dedup import remaining_bytes, repeated_spans
from marketlens.llm.tokenizer import (
    AutomatonTokenizer,
    encode_and_decode,
    tokenizer_path,
)
from marketlens.llm.toxicity import ToxicityModel
from marketlens.llm.url_filter import HostReputation, UrlRule, page_outcomes

PACKING_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
DOCUMENT_END_ID = 1
LANGUAGE_MODEL_ORDER = 2
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's position and the CRC-32 of its ids."""
    tokenizer = AutomatonTokenizer.load(
        tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    )
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, DOCUMENT_END_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its space-separated ids and decoded text."""
    tokenizer = AutomatonTokenizer.load(tokenizer_path(WORD_VOCABULARY, tokenizer_dir))
    return encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = LANGUAGE_MODEL_ORDER
) -> DataFrame:
    """Return each document's log10 probability under a Katz backoff model. One of seven folds is `held_out` of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(7) == 2
    model = KatzModel.fit(documents.filter(~held_out), order)
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic. One of five folds is `held_out` of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    model = ToxicityModel.fit_documents(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the manual rules, falling back to host reputation learned from labelled pages."""
    pages, documents, labels = (
        read_corpus_table(spark, data_dir, name)
        for name in ("pages", "documents", "labels")
    )
    return HostReputation.fit(page_outcomes(pages, documents, labels)).judge(
        pages, URL_RULES
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicate documents (Jaccard similarity >= 0.9 on three-word shingles)."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    ).components()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case. The largest id in each group is retained."""
    return exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        stays="largest",
        ignore_ascii_case=True,
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicate vectors (cosine similarity >= 0.98) within each label."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes, returning per-document removal counts and the remainder's SHA-256."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return remaining_bytes(documents, repeated_spans(documents, min_bytes=400)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality. One of three folds is `held_out` of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(3) == 1
    model = QualityModel.fit(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
