"""Shuffle large numbers of small entries as compressed blocks, one Spark row per block."""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from marketlens.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

PARTS_SCHEMA = "part bigint, entries bigint, data binary"
MAX_FAN_OUT = 1_024

Columns = list[np.ndarray]

_COLUMN_HEADER_FORMAT = "<cBI"


def serialize_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress 64-bit columns of any lengths. Bytes are grouped by significance for a better compression ratio."""
    header, byte_planes = [bytes([len(columns)])], []
    for column in map(np.ascontiguousarray, columns):
        width = (int(column.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        header.append(
            struct.pack(
                _COLUMN_HEADER_FORMAT, column.dtype.kind.encode(), width, len(column)
            )
        )
        byte_planes.append(column.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes())
    return b"".join(header) + pa.compress(b"".join(byte_planes), "zstd", asbytes=True)


def deserialize_columns(data: bytes) -> Columns:
    header_size = 1 + data[0] * struct.calcsize(_COLUMN_HEADER_FORMAT)
    layout = list(struct.iter_unpack(_COLUMN_HEADER_FORMAT, data[1:header_size]))
    size = sum(width * length for _, width, length in layout)
    byte_planes = np.frombuffer(
        pa.decompress(memoryview(data)[header_size:], size, "zstd", asbytes=True),
        np.uint8,
    )
    columns = []
    for kind, width, length in layout:
        column = np.zeros((length, 8), np.uint8)
        for byte_index in range(width):
            column[:, byte_index], byte_planes = (
                byte_planes[:length],
                byte_planes[length:],
            )
        columns.append(column.ravel().view(f"<{kind.decode()}8"))
    return columns


def build_parts_batch(
    part_ids: Sequence[int], entry_counts: Sequence[int], data: Sequence[bytes]
) -> pa.RecordBatch:
    columns = [
        pa.array(part_ids, pa.int64()),
        pa.array(entry_counts, pa.int64()),
        pa.array(data, pa.binary()),
    ]
    return pa.record_batch(columns, ["part", "entries", "data"])


def concat_parts(parts: Iterable[Columns]) -> Columns:
    return [np.concatenate(column) for column in zip(*parts)]


@dataclass(frozen=True)
class ShuffleRoute:
    """Routing plan from any sender to one of roughly `places` destination addresses.

    A sender writing directly to a million addresses would emit one entry per block. Above `MAX_FAN_OUT`
    addresses, blocks therefore pass through relays, each serving a range of `widths[hop]` addresses
    for a few senders. This keeps blocks large, and a relay receives about as much data as a sender holds.
    """

    places: int
    widths: tuple[int, ...]

    @classmethod
    def to(cls, num_addresses: int) -> ShuffleRoute:
        num_hops = math.ceil(math.log(max(num_addresses, 2), MAX_FAN_OUT))
        fan_out = math.ceil(num_addresses ** (1 / num_hops))
        return cls(
            num_addresses, tuple(fan_out**power for power in range(num_hops - 1, 0, -1))
        )

    def next_stops(self, addresses: np.ndarray, origin: int, hop: int) -> np.ndarray:
        """Return each address's next hop. `origin` is any sender-chosen integer at hop 0, and the relay id afterwards."""
        if hop == len(self.widths):
            return addresses
        width = self.widths[hop]
        slots = (mix64(addresses) % np.uint64(self.places)).view(np.int64)
        return (
            slots
            - slots % width
            + (origin if hop else int(mix64(np.array([origin]))[0])) % width
        )


@dataclass(frozen=True)
class MessageBatch:
    """Columnar entries grouped into messages, each with a destination address, a sender and a length."""

    addresses: np.ndarray
    senders: np.ndarray
    lengths: np.ndarray
    columns: Columns

    @classmethod
    def of(cls, sender: int, addresses: np.ndarray, columns: Columns) -> MessageBatch:
        """Build a batch from one address per entry, preserving entry order within each address."""
        order = np.argsort(addresses, kind="stable")
        starts = np.flatnonzero(run_start_mask(addresses[order]))
        senders = np.full(len(starts), sender)
        lengths = np.diff(starts, append=len(order))
        return cls(
            addresses[order[starts]].astype(np.int64),
            senders,
            lengths,
            [column[order] for column in columns],
        )

    @classmethod
    def opened(cls, blocks: pa.ChunkedArray) -> MessageBatch:
        addresses, senders, lengths, *columns = concat_parts(
            deserialize_columns(block.as_py()) for block in blocks
        )
        return cls(addresses, senders, lengths, columns)

    def sorted_by(self, keys: np.ndarray) -> MessageBatch:
        if (keys[1:] >= keys[:-1]).all():
            return self
        order = np.argsort(keys, kind="stable")
        entry_order = concat_ranges(
            lengths_to_offsets(self.lengths)[order], self.lengths[order]
        )
        columns = [column[entry_order] for column in self.columns]
        return MessageBatch(
            self.addresses[order], self.senders[order], self.lengths[order], columns
        )

    def parcels(self, route: ShuffleRoute, origin: int, hop: int = 0) -> pa.RecordBatch:
        """Serialize the messages into one row per next hop, with that hop's address as `part`."""
        next_hops = route.next_stops(self.addresses, origin, hop)
        batch = self.sorted_by(next_hops)
        next_hops = np.sort(next_hops)
        message_offsets = np.append(
            np.flatnonzero(run_start_mask(next_hops)), len(next_hops)
        )
        entry_offsets = lengths_to_offsets(batch.lengths)[message_offsets]
        headers = (batch.addresses, batch.senders, batch.lengths)
        data = [
            serialize_columns(
                [
                    *(header[slice(*message_span)] for header in headers),
                    *(column[slice(*entry_span)] for column in batch.columns),
                ]
            )
            for message_span, entry_span in zip(
                pairwise(message_offsets), pairwise(entry_offsets)
            )
        ]
        return build_parts_batch(
            next_hops[message_offsets[:-1]], np.diff(entry_offsets), data
        )
