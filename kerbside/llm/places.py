"""Pack many ``(doc_id, word)`` positions into each row so that a shuffle costs about two bytes per position."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.skew import get_shuffle_partitions
from kerbside.llm.arrays import (
    binary_array,
    mix64,
    sizes_to_offsets,
    run_start_mask,
    runs,
)
from kerbside.llm.tasks import Batches, Columns, map_batches, map_groups
from kerbside.llm.words import flatten_texts

PLACES = "group long, size long, doc_steps binary, word_steps binary, exits binary, cargo binary"
GROUPS_PER_HOP = 20_000

_PLACES_AT_ONCE = 300_000


def assign_hash_groups(hashes: np.ndarray, num_groups: int) -> np.ndarray:
    """Assign uniformly distributed hashes to groups by their upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_groups) >> np.uint64(32)).astype(
        np.min_scalar_type(num_groups)
    )


def assign_document_groups(doc_ids: np.ndarray, num_groups: int) -> np.ndarray:
    return assign_hash_groups(mix64(doc_ids.view(np.uint64)), num_groups)


def _encode_varints(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode varints (seven data bits and a continuation bit per byte) into one binary value per entry of ``sizes``."""
    widths = np.ones(len(values), np.int64)
    remaining = values.view(np.uint64)
    multibyte = np.flatnonzero(remaining >= 128)
    for shift in range(14, 77, 7):
        widths[multibyte] += 1
        multibyte = multibyte[remaining[multibyte] >> np.uint64(min(shift, 63)) > 0]
    offsets = sizes_to_offsets(widths)
    packed = np.empty(offsets[-1], np.uint8)
    cursors = offsets[:-1]
    while len(cursors):
        packed[cursors] = remaining.astype(np.uint8) & 127
        pending = np.flatnonzero(remaining >= 128)
        packed[cursors[pending]] |= 128
        cursors = cursors[pending] + 1
        remaining = remaining[pending] >> np.uint64(7)
    return binary_array(packed, np.diff(offsets[sizes_to_offsets(sizes)]))


def _decode_varints(encoded: pa.Array) -> np.ndarray:
    packed = np.frombuffer(flatten_texts(encoded)[0], np.uint8)
    cursors = np.append(0, np.flatnonzero(packed < 128)[:-1] + 1)
    values = (packed[cursors] & 127).astype(np.uint64)
    pending = np.flatnonzero(packed[cursors] >= 128)
    cursors = cursors[pending] + 1
    for shift in range(7, 64, 7):
        values[pending] |= (packed[cursors] & 127).astype(np.uint64) << np.uint64(shift)
        has_more = packed[cursors] >= 128
        pending = pending[has_more]
        cursors = cursors[has_more] + 1
    return values.view(np.int64)


def _delta_encode(values: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    return np.where(is_run_start, values, np.diff(values, prepend=0))


def _delta_decode(
    deltas: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    prefix_sums = np.cumsum(deltas)
    return prefix_sums - np.repeat(prefix_sums[starts] - deltas[starts], sizes)


def pack_positions(
    group_ids: np.ndarray, doc_ids: np.ndarray, words: np.ndarray
) -> tuple[Columns, np.ndarray]:
    """Return the position columns of ``PLACES``, one row per group, and the sort indices applied to the input."""
    order = np.argsort(group_ids, kind="stable")
    group_ids = group_ids[order]
    doc_ids = doc_ids[order]
    words = words[order]
    is_group_start = run_start_mask(group_ids)
    starts, sizes = runs(is_group_start)
    doc_deltas = _delta_encode(doc_ids, is_group_start)
    columns = {
        "group": group_ids[starts],
        "size": sizes,
        # Zigzag-encode so that small negative deltas are as compact as small positive ones.
        "doc_steps": _encode_varints((doc_deltas << 1) ^ (doc_deltas >> 63), sizes),
        "word_steps": _encode_varints(
            _delta_encode(words, is_group_start | (doc_deltas != 0)), sizes
        ),
    }
    return columns, order


def unpack_positions(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed rows into arrays of document ids and word offsets."""
    sizes = rows["size"].to_numpy()
    zigzag = _decode_varints(rows["doc_steps"])
    starts = sizes_to_offsets(sizes)[:-1]
    is_run_start = zigzag != 0
    is_run_start[starts] = True
    doc_deltas = (zigzag.view(np.uint64) >> np.uint64(1)).view(np.int64) ^ -(zigzag & 1)
    return _delta_decode(doc_deltas, starts, sizes), _delta_decode(
        _decode_varints(rows["word_steps"]), *runs(is_run_start)
    )


class PayloadCodec(NamedTuple):
    """Functions to serialise per-position values into one binary value per row, given the row sizes, and back."""

    pack: Callable[[np.ndarray, np.ndarray], pa.Array | list[bytes]]
    unpack: Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class Router:
    """Shuffles positions, each with an optional payload, to the task that processes their group.

    Each batch slice emits one row per group, so with very many groups each row would hold a single position. In that
    case the shuffle takes two hops: positions first go to a hub that serves ``hub_groups`` groups and repacks them
    into fuller rows for those groups.
    """

    groups: int
    hub_groups: int
    cargo: PayloadCodec | None

    @classmethod
    def to(cls, num_groups: int, payload_codec: PayloadCodec | None = None) -> "Router":
        return cls(
            num_groups,
            math.isqrt(num_groups) if num_groups > GROUPS_PER_HOP else 1,
            payload_codec,
        )

    def send(
        self,
        group_ids: np.ndarray,
        doc_ids: np.ndarray,
        words: np.ndarray,
        payloads: np.ndarray | None = None,
    ) -> Columns:
        """Encode positions and payloads as ``PLACES`` rows to pass to ``receive``."""
        hub_ids, group_offsets = np.divmod(group_ids, self.hub_groups)
        columns, order = pack_positions(hub_ids, doc_ids, words)
        sizes = columns["size"]
        nulls = pa.nulls(len(columns["size"]))
        columns["exits"] = (
            _encode_varints(group_offsets[order].astype(np.int64), sizes)
            if self.hub_groups > 1
            else nulls
        )
        columns["cargo"] = (
            self.cargo.pack(payloads[order], sizes) if self.cargo else nulls
        )
        return columns

    def send_by_document(self, doc_ids: np.ndarray, words: np.ndarray) -> Columns:
        return self.send(assign_document_groups(doc_ids, self.groups), doc_ids, words)

    def receive(
        self,
        packed: DataFrame,
        func: Callable[[pa.RecordBatch], Iterator[Columns]],
        schema: str,
    ) -> DataFrame:
        """Shuffle the packed rows by group and apply ``func`` to all rows of each group."""
        if self.hub_groups > 1:
            tasks_per_hub = max(
                get_shuffle_partitions(packed) * self.hub_groups // self.groups, 1
            )
            salted = packed.withColumn("salt", F.spark_partition_id() % tasks_per_hub)
            packed = map_batches(
                salted.repartition("group", "salt").sortWithinPartitions("group"),
                self._pass_on,
                PLACES,
            )
        return map_groups(packed, ["group"], func, schema)

    def _pass_on(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start, count in zip(
                *runs(
                    run_start_mask(
                        np.cumsum(batch["size"].to_numpy()) // _PLACES_AT_ONCE
                    )
                )
            ):
                rows = batch.slice(start, count)
                hub_ids = np.repeat(rows["group"].to_numpy(), rows["size"].to_numpy())
                group_ids = hub_ids * self.hub_groups + _decode_varints(rows["exits"])
                payloads = self.cargo.unpack(rows["cargo"]) if self.cargo else None
                yield replace(self, hub_groups=1).send(
                    group_ids, *unpack_positions(rows), payloads
                )


def merge_adjacent_windows(
    router: Router, packed: DataFrame, window_words: int
) -> DataFrame:
    """Merge each maximal run of windows that start one word apart into a ``doc_id, start, length`` word span.

    The window start positions must have been routed by document.
    """
    return router.receive(
        packed,
        partial(_merge_group_windows, window_words),
        "doc_id long, start long, length long",
    )


def _merge_group_windows(window_words: int, rows: pa.RecordBatch) -> Iterator[Columns]:
    doc_ids, word_offsets = unpack_positions(rows)
    order = np.lexsort((word_offsets, doc_ids))
    doc_ids = doc_ids[order]
    word_offsets = word_offsets[order]
    starts, sizes = runs(
        run_start_mask(doc_ids) | (np.diff(word_offsets, prepend=0) > 1)
    )
    lengths = word_offsets[starts + sizes - 1] - word_offsets[starts] + window_words
    yield {"doc_id": doc_ids[starts], "start": word_offsets[starts], "length": lengths}
