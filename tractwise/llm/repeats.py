"""Find all long repeated substrings in a table of byte streams using a sharded suffix array.

A *window* is ``length`` consecutive bytes. Its *anchor* is its minimizer, the shorter substring with the minimum hash,
so equal windows have equal anchors (winnowing; Schleimer et al. 2003). Adjacent windows sharing an anchor form a
*passage*. Passages are partitioned by anchor, so each shard's suffix array contains all occurrences of its windows.

Three optimizations keep shards small without losing matches. Passages with a unique anchor cannot contain a repeat and
are filtered out. Identical passages are deduplicated by anchor and 64-bit digest. Finally, passages of anchors that
are still skewed are split again with progressively longer anchors, up to the window length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_list, count, lit, struct
from pyspark.sql.types import StructType

from tractwise.llm.arrays import (
    Ragged,
    bounded_slices,
    sliding_uint64,
    mix,
    run_lengths,
    run_starts,
    sliding_hashes,
)
from tractwise.llm.frames import Materializer, join_lookup, rebatch_by_group
from tractwise.llm.suffix_sort import adjacent_prefixes, suffix_array

SHARD_PASSAGES = 2048
_TILE_BITS = 16
_PASSAGE_WINDOWS = 512
_PASSAGE_KEY = ["anchor", "digest"]
_PASSAGE_SPAN_SCHEMA = "owner long, shared boolean, start int, size int, anchor long, digest long, nth int, again boolean"
_PASSAGE_SCHEMA = "anchor long, digest long, owner long, shared boolean, data binary"


@dataclass(frozen=True)
class RepeatSearch:
    """Search for repeated substrings of ``length`` bytes. ``across_owners`` ignores repeats confined to one owner.

    ``shard_passages`` limits the memory used by each suffix array and does not affect the result.
    """

    length: int
    across_owners: bool = False
    shard_passages: int = SHARD_PASSAGES

    def __post_init__(self):
        if not 8 <= self.length <= 10_000:
            raise ValueError("The length of a repeat must be from 8 to 10,000 bytes.")

    def spans(
        self, streams: DataFrame, keys: list[str], store: Materializer
    ) -> DataFrame:
        """Return ``(*keys, start, end)`` spans that cover all repeats. Spans may overlap.

        ``streams`` must have the key columns, binary ``data``, and numeric ``scope`` and ``owner``. Rows with equal
        keys must have identical data. Matches are limited to one scope and never cross stream boundaries.
        """
        anchor_sizes = sorted(
            {max(8, self.length // 3), max(8, self.length * 7 // 8), self.length}
        )
        return self._spans(
            streams.withColumn("shared", lit(False)), keys, anchor_sizes, store
        )

    def _spans(
        self,
        streams: DataFrame,
        keys: list[str],
        anchor_sizes: list[int],
        store: Materializer,
    ) -> DataFrame:
        occurrences = store(
            self._uses_of_recurring_anchors(streams, keys, anchor_sizes[0])
        )
        passages = store(self._distinct_passages(streams, keys, occurrences))
        skewed_anchors = store(
            passages.groupBy("anchor").count().where(col("count") > self.shard_passages)
        )
        if len(anchor_sizes) == 1 or skewed_anchors.isEmpty():
            matches = self._search(passages)
        else:
            skewed_passages = passages.join(skewed_anchors, "anchor", "left_semi")
            skewed_passages = skewed_passages.withColumnsRenamed(
                {"anchor": "scope", "digest": "part"}
            )
            matches = self._spans(
                skewed_passages, ["scope", "part"], anchor_sizes[1:], store
            )
            matches = self._search(
                passages.join(skewed_anchors, "anchor", "left_anti")
            ).union(matches)
        joined = join_lookup(
            occurrences.select(*keys, *_PASSAGE_KEY, col("start").alias("origin")),
            matches,
            _PASSAGE_KEY,
        )
        return joined.select(
            *keys,
            *((col("origin") + col(bound)).alias(bound) for bound in ("start", "end")),
        )

    def _uses_of_recurring_anchors(
        self, streams: DataFrame, keys: list[str], anchor_size: int
    ) -> DataFrame:
        """Return the passage occurrences whose anchor may appear more than once.

        ``nth`` numbers an anchor's occurrences within a batch and salts hot anchors, so each window partition receives
        at most one row per batch.
        """
        schema = StructType(
            [*streams.select(*keys).schema, *StructType.fromDDL(_PASSAGE_SPAN_SCHEMA)]
        )
        # Sort so that a retried task produces the same batches.
        occurrences = streams.sortWithinPartitions(*keys).mapInArrow(
            partial(self._cut, keys, anchor_size), schema
        )
        with_counts = occurrences.withColumn(
            "batches", count("*").over(Window.partitionBy("anchor", "nth"))
        )
        return with_counts.where("shared OR again OR batches > 1").drop(
            "nth", "again", "batches"
        )

    def _distinct_passages(
        self, streams: DataFrame, keys: list[str], occurrences: DataFrame
    ) -> DataFrame:
        """Deduplicate passages and read each one's bytes from its first occurrence. ``shared`` flags duplicates."""
        is_duplicated = (
            F.min("owner") != F.max("owner") if self.across_owners else count("*") > 1
        )
        deduplicated = occurrences.groupBy(*_PASSAGE_KEY).agg(
            F.min("owner").alias("owner"),
            (bool_or("shared") | is_duplicated).alias("shared"),
            F.min(struct(*keys, "start", "size")).alias("first"),
        )
        passage_spans = collect_list(
            struct(*_PASSAGE_KEY, "owner", "shared", "first.start", "first.size")
        ).alias("wanted")
        spans_by_stream = deduplicated.groupBy(
            *(col("first")[key].alias(key) for key in keys)
        ).agg(passage_spans)
        sources = join_lookup(streams.select(*keys, "data"), spans_by_stream, keys)
        return sources.select("data", "wanted").mapInArrow(
            _copy_passages, _PASSAGE_SCHEMA
        )

    def _search(self, passages: DataFrame) -> DataFrame:
        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(
                self._search_shard,
                rebatch_by_group(batches, ["anchor"], self.shard_passages),
            )

        shards = passages.repartition("anchor").sortWithinPartitions("anchor")
        return shards.mapInArrow(
            search_shards, "anchor long, digest long, start long, end long"
        )

    def _search_shard(self, shard: pa.RecordBatch) -> pa.RecordBatch:
        text = Ragged.of_bytes(shard["data"])
        passage_ids = text.rows
        order = suffix_array(text.values, self.length)
        is_full_window = (
            np.arange(len(order)) + self.length <= text.offsets[1:][passage_ids]
        )
        windows = order[is_full_window[order]]
        group_starts = (
            np.flatnonzero(
                adjacent_prefixes(text.values, windows, self.length) < self.length
            )
            + 1
        )
        groups = Ragged(
            passage_ids[windows], np.concatenate([[0], group_starts, [len(windows)]])
        )

        owners = (
            shard["owner"].to_numpy()[groups.values] if self.across_owners else windows
        )
        is_repeated = owners != np.repeat(owners[groups.offsets[:-1]], groups.sizes)
        is_repeated |= shard["shared"].to_numpy(zero_copy_only=False)[groups.values]
        match_starts = np.sort(
            windows[np.repeat(groups.sums(is_repeated, np.int64) > 0, groups.sizes)]
        )

        runs = Ragged.of_sizes(
            match_starts, run_lengths(match_starts - np.arange(len(match_starts)))
        )
        span_starts = match_starts[runs.offsets[:-1]]
        relative_starts = span_starts - text.offsets[passage_ids[span_starts]]
        spans = (
            shard.select(_PASSAGE_KEY)
            .take(passage_ids[span_starts])
            .append_column("start", pa.array(relative_starts))
        )
        return spans.append_column(
            "end", pa.array(relative_starts + runs.sizes - 1 + self.length)
        )

    def _cut(
        self, keys: list[str], anchor_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = Ragged.of_bytes(batch["data"])
            if len(text.values) < self.length:
                continue
            rows, starts, sizes, anchors, is_periodic = _split_into_passages(
                text, self.length, anchor_size
            )
            anchors = (
                mix(anchors) + batch["scope"].to_numpy().astype(np.uint64)[rows]
            ).view(np.int64)
            data = memoryview(text.values)
            digests = (
                xxhash.xxh3_64_intdigest(data[start : start + size])
                for start, size in zip(starts.tolist(), sizes.tolist())
            )
            digests = np.fromiter(digests, np.uint64, len(starts)).view(np.int64)

            order = np.argsort(anchors, kind="stable")
            counts = run_lengths(anchors[order])
            span_columns = [
                (starts - text.offsets[rows]).astype(np.int32),
                sizes.astype(np.int32),
                anchors,
                digests,
            ]
            columns = batch.select([*keys, "owner", "shared"]).take(rows[order]).columns
            columns += [column[order] for column in span_columns]
            columns += [
                Ragged.ranges(0, counts).values.astype(np.int32),
                np.repeat(counts > 1, counts) | is_periodic[order],
            ]
            yield pa.record_batch(
                columns,
                [
                    *keys,
                    "owner",
                    "shared",
                    "start",
                    "size",
                    *_PASSAGE_KEY,
                    "nth",
                    "again",
                ],
            )


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged_spans = []
    for start, end in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = (merged_spans[-1][0], max(merged_spans[-1][1], end))
        else:
            merged_spans.append((start, end))
    return merged_spans


def _split_into_passages(
    text: Ragged, length: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Return each passage's row, start, size, anchor and whether the anchor may repeat within it.

    Every window belongs to one passage.
    """
    tile_stride = (1 << _TILE_BITS) - length
    tile_starts = range(0, len(text.values) - length + 1, tile_stride)
    tiles = [
        _anchor_changes(
            text.values[start : start + tile_stride + length - 1],
            start,
            length,
            anchor_size,
        )
        for start in tile_starts
    ]
    changes, anchors = map(np.concatenate, zip(*tiles))
    changes = changes[run_starts(anchors)]
    is_periodic = run_lengths(anchors) > 1
    anchors = anchors[run_starts(anchors)]

    start_limits = np.maximum(text.offsets[1:] - length + 1, text.offsets[:-1])
    boundaries = np.sort(np.concatenate([changes, text.offsets, start_limits]))
    rows = np.searchsorted(text.offsets[:-1], boundaries[:-1], "right") - 1
    window_counts = np.where(
        boundaries[:-1] < start_limits[rows], np.diff(boundaries), 0
    )
    # Periodic text has the same anchor throughout, so split it into bounded chunks.
    chunks = Ragged.ranges(0, -(-window_counts // _PASSAGE_WINDOWS))
    segment_ids = chunks.rows
    offsets = chunks.values * _PASSAGE_WINDOWS
    starts = boundaries[segment_ids] + offsets
    sizes = (
        np.minimum(window_counts[segment_ids] - offsets, _PASSAGE_WINDOWS) + length - 1
    )
    anchor_indices = np.searchsorted(changes, starts, "right") - 1
    return (
        rows[segment_ids],
        starts,
        sizes,
        anchors[anchor_indices],
        is_periodic[anchor_indices],
    )


def _anchor_changes(
    data: np.ndarray, base_offset: int, length: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the hashes of those anchors."""
    hashes = sliding_hashes(
        mix(sliding_uint64(data)[: len(data) - 7]), anchor_size, covered=8
    )
    minima = hashes << _TILE_BITS | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    n_candidates = length - anchor_size + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    changes = np.flatnonzero(run_starts(minima))
    anchors = hashes[minima[changes] % (1 << _TILE_BITS)]
    # Periodic text produces runs of identical anchors. The first two of each run are enough to detect this.
    keep_mask = run_starts(anchors) | np.roll(run_starts(anchors), 1)
    return base_offset + changes[keep_mask], anchors[keep_mask]


def _copy_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = Ragged.of_bytes(batch["data"])
        spans = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        starts = (
            text.offsets[batch["wanted"].value_parent_indices().to_numpy()]
            + spans["start"].to_numpy()
        )
        sizes = spans["size"].to_numpy()
        for chunk in bounded_slices(sizes, 1 << 19):
            data = Ragged.of_sizes(
                text.values[Ragged.ranges(starts[chunk], sizes[chunk]).values],
                sizes[chunk],
            )
            yield spans[chunk].drop_columns(["start", "size"]).append_column(
                "data", data.to_binary()
            )
