"""Small synthetic corpora and reference implementations shared across tests."""

import random
import re
import string

import duckdb
import pyarrow as pa

from marketlens.definitions import build_definition_sql

SYLLABLES = "ba ko ri mu te sa no vi lé gü pa do".split()
# Column names the operators use internally, to verify that extra input columns do not cause collisions.
CLASHING_COLUMNS = (
    "score",
    "ids",
    "key",
    "spans",
    "start",
    "band",
    "component",
    "part",
    "rank",
    "count",
    "label",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(rng: random.Random, num_words: int, longest: int = 4) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, longest)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, ties, extreme IDs, a duplicate row and a very long text."""
    rng = random.Random(7)
    duplicate_text = random_text(rng, 90)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "oNE"),
        (-(2**63), "Ünï 日本語 😀 text"),
        (2**63 - 1, "ünï 日本語 😀 text"),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, random_text(rng, 60_000)),
        (None, "no id"),
    ]


def drop_null_ids(rows: list[tuple]) -> list[tuple]:
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def create_documents_df(spark, rows: list[tuple], partitions: int = 3):
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{name: pa.nulls(len(rows), pa.string()) for name in CLASHING_COLUMNS},
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_corpus_reference_query(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return connection.sql(build_definition_sql(name)).to_arrow_table()
