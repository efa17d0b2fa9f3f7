"""Split CSV files of any size into records in parallel, with support for multiline quoted fields.

A task that starts mid-file cannot tell whether it is inside a quoted field. A first pass therefore
computes each split's final quote state for both possible initial states. Chaining these in file order
resolves each split's actual initial state. A small shuffle then reassembles the few records that span splits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from marketlens.runtime import materialize, with_broadcast_hint

# A field is quoted only if it starts with a quote. Within it, a doubled quote is an escape and does not close it.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]|"")*'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:{_QUOTED_PREFIX_PATTERN}")?(?:[^",][^,]*)?,)*{_QUOTED_PREFIX_PATTERN}$'
)

_SPLIT_SUMMARY_SCHEMA = "file string, split bigint, ends_inside array<boolean>, ends_a_record array<boolean>, header string"
_SPLIT_BOUNDARY_SCHEMA = (
    "file string, split bigint, continues bigint, runs_on boolean, header string"
)
_FRAGMENT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "begun_in": pa.int64(),
        "split": pa.int64(),
        "record": pa.string(),
    }
)


def read_records(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return the header shared by all files at `path` and a DataFrame of each `record` without its line terminator."""
    lines_df = _read_lines(spark, path)
    boundaries_df = materialize(
        lines_df.mapInArrow(_summarise_splits, _SPLIT_SUMMARY_SCHEMA)
        .groupBy("file")
        .applyInArrow(_resolve_split_boundaries, _SPLIT_BOUNDARY_SCHEMA)
    )
    split_count, continuation_count, header, max_header = boundaries_df.agg(
        count("*"), count("continues"), F.min("header"), F.max("header")
    ).first()
    if header is None or header != max_header:
        raise ValueError(
            f"The files of {path} must all begin with the same header line."
        )

    if not continuation_count:
        aligned_df = lines_df.withColumns(
            {"continues": lit(None).cast("bigint"), "runs_on": lit(False)}
        )
        return header, _extract_fragments(aligned_df).select("record")
    annotated_df = lines_df.join(
        with_broadcast_hint(boundaries_df.drop("header"), split_count),
        ["file", "split"],
        "left",
    )
    sorted_fragments = sort_array(collect_list(struct("split", "record")))["record"]
    fragments_df = _extract_fragments(
        annotated_df.filter("continues IS NOT NULL OR runs_on")
    ).filter("begun_in IS NOT NULL")
    reassembled_df = fragments_df.groupBy("file", "begun_in").agg(
        array_join(sorted_fragments, "\n").alias("record")
    )
    return header, _extract_fragments(annotated_df).filter("begun_in IS NULL").select(
        "record"
    ).union(reassembled_df.select("record"))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` with its source `file` and `split` offset.

    Spark sizes splits based on the cores available at planning time. The scan is planned once so that
    every pass sees the same splits, even if executors are added or removed in between.
    """
    scan_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        make_valid_utf8("value").alias("line"),
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan_df._jdf.rdd(), scan_df._jdf.schema()),
        spark,
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """Yield the metadata and an iterator of line batches for each split in a partition."""

    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_changes = [
                pc.not_equal(batch[key][1:], batch[key][:-1])
                for key in ("file", "split")
            ]
            for start, stop in pairwise(
                [0, *(np.flatnonzero(pc.or_(*key_changes)) + 1), batch.num_rows]
            ):
                yield batch[start:stop]

    for split, chunks in groupby(
        slice_batches(), lambda chunk: chunk[:1].drop_columns("line").to_pylist()[0]
    ):
        yield split, (chunk["line"] for chunk in chunks)


def _ends_inside_quotes(lines: pa.Array) -> np.ndarray:
    """Return whether each line ends inside quotes. Row 0 assumes the batch starts outside quotes, row 1 inside."""
    from_outside = np.zeros(len(lines), bool)
    from_inside = np.ones(len(lines), bool)
    quote_line_indices = np.flatnonzero(pc.match_substring(lines, '"'))
    for ends_in_quotes, prefix in (from_outside, ""), (from_inside, '"'):
        prefixed_lines = pc.binary_join_element_wise(
            prefix, lines.take(quote_line_indices), ""
        )
        ends_in_quotes[quote_line_indices] = pc.match_substring_regex(
            prefixed_lines, _UNCLOSED_QUOTE_PATTERN
        )
    # Each line preserves the quote state, toggles it, or resets it to a fixed value.
    toggle_parity = np.cumsum(from_outside & ~from_inside) % 2 == 1
    last_reset_index = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset_index < 0,
            np.array([[False], [True]]),
            (from_outside ^ toggle_parity)[last_reset_index],
        )
        ^ toggle_parity
    )


def _summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, line_batches in _group_by_split(batches):
        in_quotes = np.array([False, True])
        has_record_end = np.zeros(2, bool)
        header = None
        for lines in line_batches:
            if header is None and not split["split"]:
                header = lines[0].as_py().removesuffix("\r")
            quote_states = _ends_inside_quotes(lines)[in_quotes.astype(int)]
            in_quotes = quote_states[:, -1]
            has_record_end = has_record_end | ~quote_states.all(axis=1)
        summary = split | {"ends_inside": in_quotes, "ends_a_record": has_record_end}
        yield pa.RecordBatch.from_pylist([summary]).append_column(
            "header", pa.array([header], pa.string())
        )


def _resolve_split_boundaries(summaries: pa.Table) -> pa.Table:
    """Resolve the record boundaries for each split of one file.

    `continues` is the offset of the split where a carried-over record started, or null if there is none.
    `runs_on` is true if the split's last record extends into the next split.
    """
    summaries = summaries.sort_by("split")
    start_splits = [None]
    for split in summaries.to_pylist():
        starts_in_quotes = start_splits[-1] is not None
        record_spans_split = starts_in_quotes and not split["ends_a_record"][True]
        start_split = start_splits[-1] if record_spans_split else split["split"]
        start_splits.append(
            start_split if split["ends_inside"][starts_in_quotes] else None
        )
    if start_splits[-1] is not None:
        raise ValueError(f"{summaries['file'][0]} ends inside a quoted field.")
    start_split = pa.array(start_splits, pa.int64())
    split_metadata = summaries.select(["file", "split", "header"])
    return split_metadata.append_column("continues", start_split[:-1]).append_column(
        "runs_on", start_split[1:].is_valid()
    )


def _extract_fragments(lines_df: DataFrame) -> DataFrame:
    """Return complete records and record fragments. For fragments, `begun_in` is the split where the record starts."""
    return lines_df.mapInArrow(
        _assemble_fragments, "file string, begun_in bigint, split bigint, record string"
    )


def _assemble_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, line_batches in _group_by_split(batches):
        start_split = split["continues"]
        skip_header = not split["split"]
        in_quotes = start_split is not None
        pending_lines = pa.array([], pa.string())
        for lines in line_batches:
            quote_states = _ends_inside_quotes(lines)[int(in_quotes)]
            offsets = np.append(
                0, np.flatnonzero(~quote_states) + 1 + len(pending_lines)
            ).astype(np.int32)
            lines = pa.concat_arrays([pending_lines, lines])
            in_quotes = quote_states[-1]
            pending_lines = lines[offsets[-1] :]
            records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
            records = pc.utf8_rtrim(records, "\r")
            if len(records) and (skip_header or start_split is not None):
                yield _to_fragment_batch(
                    records[: int(not skip_header)], split, start_split
                )
                records = records[1:]
                start_split = None
                skip_header = False
            yield _to_fragment_batch(records, split, None)
        if bool(in_quotes) is not split["runs_on"]:
            raise ValueError(f"{split['file']} has changed while it was being read.")
        if in_quotes:
            trailing_fragment = pa.array(["\n".join(pending_lines.to_pylist())])
            yield _to_fragment_batch(
                trailing_fragment,
                split,
                split["split"] if start_split is None else start_split,
            )


def _to_fragment_batch(
    records: pa.Array, split: dict, start_split: int | None
) -> pa.RecordBatch:
    metadata = (
        (None, None, None)
        if start_split is None
        else (split["file"], start_split, split["split"])
    )
    metadata_cols = (
        pa.repeat(pa.scalar(value, dtype), len(records))
        for value, dtype in zip(metadata, _FRAGMENT_SCHEMA.types)
    )
    return pa.record_batch([*metadata_cols, records], _FRAGMENT_SCHEMA)
