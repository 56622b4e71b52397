"""Near-duplicate clustering with SuperMinHash signatures, LSH banding, exact verification and union-find.

Any two shingle sets that share an LSH bucket either end up in the same component or are shown to be dissimilar, without
materializing all pairs in the bucket. Identical sets are deduplicated. Sets with too many shingles that occur in no
other candidate are pruned, which empties the hot buckets caused by boilerplate. Each set is then verified against one
central neighbour, which connects a large cluster of duplicates in linear time. Only buckets that still span several
components are searched, in tiles of bounded size: each set outside the bucket's largest component is compared with the
others using a 128-byte parity sketch.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tractwise.llm.arrays import Ragged, bounded_slices, run_lengths
from tractwise.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    Materializer,
    document_key,
    materialize,
    select_keyed_texts,
    join_lookup,
    rebatch_by_group,
    with_text_metrics,
    working_tables,
)
from tractwise.llm.sketches import (
    band_buckets,
    parity_sketches,
    set_digests,
    shingle_sets,
    super_minhash,
)
from tractwise.operators.graph import connected_components
from tractwise.operators.ranking import top_per_group

_SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>"
_TILE_KEY_COLUMNS = ["bucket", "low_block", "high_block"]
_PAIR_BATCH_SIZE = 20_000


def group_near_duplicates(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 4,
    block_sets: int = 1024,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Words are split on ASCII whitespace, with A-Z lower-cased, and shingles are identified by 64-bit hashes. Adds
    ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept`` (whether the row has that
    id). With the default bands, the false negative rate for a pair at 80% is below one in twenty million.
    ``block_sets`` limits how much of a bucket one task processes and does not affect the result.

    A null text or one without words matches nothing. Null ids sort last, and all rows that tie for a component's
    minimum id are kept; ``group_key`` distinguishes components even then. Otherwise the conventions of
    ``tractwise.llm`` apply.
    """

    def compute_sketches(texts: Ragged) -> dict:
        sets = shingle_sets(texts, shingle_words)
        buckets = band_buckets(super_minhash(sets, bands * band_size), bands)
        return {
            "n_shingles": sets.sizes,
            "digest": set_digests(sets).to_binary(),
            "buckets": buckets.to_lists(),
        }

    texts = select_keyed_texts(docs)
    with working_tables() as store:
        sketches = store(
            with_text_metrics(texts, compute_sketches, _SKETCH_SCHEMA).drop("text")
        )
        distinct_sets = store(_distinct_shingle_sets(sketches))
        candidate_sets = store(
            _build_candidate_sets(texts, distinct_sets, shingle_words)
        )
        labels = _cluster_candidate_sets(candidate_sets, min_percent, block_sets, store)
        doc_components = materialize(
            _assign_component_ids(sketches, distinct_sets, labels)
        )
    return join_lookup(docs, doc_components, document_key(), "left").withColumn(
        "kept", expr("doc_id <=> component_id")
    )


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Deduplicate shingle sets, keeping the document with the minimum id, and assign each set a ``node`` id."""
    first_doc = F.min(struct(isnull("doc_id"), *DOCUMENT_KEY_COLUMNS, "buckets")).alias(
        "first"
    )
    representatives = sketches.where("n_shingles > 0").groupBy("digest").agg(first_doc)
    fields = (f"first.{name}" for name in (*DOCUMENT_KEY_COLUMNS, "buckets"))
    return representatives.select(
        "digest", *fields, monotonically_increasing_id().alias("node")
    )


def _build_candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, shingle_words: int
) -> DataFrame:
    """Build full shingle sets for nodes that share ``buckets``. ``centrality`` is the total size of those buckets."""

    def compute_set_columns(text_batch: Ragged) -> dict:
        sets = shingle_sets(text_batch, shingle_words)
        return {
            "size": sets.sizes,
            "shingles": sets.to_lists(),
            "parity": parity_sketches(sets).to_binary(),
        }

    members = distinct_sets.select(
        *DOCUMENT_KEY_COLUMNS, "node", explode("buckets").alias("bucket")
    )
    collisions_by_node = join_lookup(
        members, members.groupBy("bucket").count().where("count > 1"), ["bucket"]
    ).groupBy(*DOCUMENT_KEY_COLUMNS, "node")
    candidates = collisions_by_node.agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )
    candidate_texts = join_lookup(
        texts, candidates, DOCUMENT_KEY_COLUMNS
    ).dropDuplicates(["node"])
    return with_text_metrics(
        candidate_texts,
        compute_set_columns,
        "size long, shingles array<long>, parity binary",
    ).drop(*DOCUMENT_KEY_COLUMNS, "text")


def _assign_component_ids(
    sketches: DataFrame, distinct_sets: DataFrame, labels: DataFrame
) -> DataFrame:
    labelled_sets = distinct_sets.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    min_doc_keys = labelled_sets.groupBy("component").agg(
        F.min(struct(isnull("doc_id"), *DOCUMENT_KEY_COLUMNS)).alias("least")
    )
    digest_lookup = join_lookup(labelled_sets, min_doc_keys, ["component"]).select(
        "digest", "least"
    )
    labelled_docs = join_lookup(
        sketches.select(*DOCUMENT_KEY_COLUMNS, "n_shingles", "digest").distinct(),
        digest_lookup,
        ["digest"],
        "left",
    )
    group_key_columns = [
        coalesce(f"least.{name}", name).alias(name) for name in DOCUMENT_KEY_COLUMNS
    ]
    return labelled_docs.select(
        *DOCUMENT_KEY_COLUMNS,
        "n_shingles",
        group_key_columns[0].alias("component_id"),
        struct(*group_key_columns).alias("group_key"),
    )


def _cluster_candidate_sets(
    candidate_sets: DataFrame, percent: int, block_sets: int, store: Materializer
) -> DataFrame:
    """Return ``(node, component)`` labels for the sets that have a near duplicate.

    Each iteration verifies only a set's ``quota`` nearest neighbours in other components. The quota grows until no set
    reaches it, so every possible edge is covered, but most are skipped because their components have already merged.
    """
    members = (
        store(_filter_linkable_sets(candidate_sets, percent))
        .withColumn("bucket", explode("buckets"))
        .drop("buckets")
    )
    checked_pairs = store(
        _verify_similarity(_pair_by_centrality(members), candidate_sets, percent)
    )
    labels = store(connected_components(checked_pairs.where("similar")))
    quota = 8
    while True:
        neighbours = store(
            _find_closest_pairs(
                _unresolved_bucket_members(members, labels, block_sets), percent, quota
            )
        )
        if neighbours.isEmpty():
            return labels
        pairs = neighbours.select(
            least("node", "partner").alias("source"),
            greatest("node", "partner").alias("target"),
        )
        newly_checked = store(
            _verify_similarity(
                pairs.distinct().join(checked_pairs, ["source", "target"], "left_anti"),
                candidate_sets,
                percent,
            )
        )
        checked_pairs = checked_pairs.union(newly_checked)
        if not newly_checked.where("similar").isEmpty():
            labels = store(connected_components(checked_pairs.where("similar")))
        if neighbours.where(col("rank") == quota).isEmpty():
            return labels
        quota *= 8


def _filter_linkable_sets(candidate_sets: DataFrame, percent: int) -> DataFrame:
    """Keep sets with enough ``common`` shingles (those also in another set) to reach the similarity threshold."""
    by_shingle = candidate_sets.select(
        "node", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared_shingles = by_shingle.agg(
        F.min("node").alias("node"), count("*").alias("holders")
    ).where("holders = 1")
    sets_with_counts = candidate_sets.drop("shingles").join(
        unshared_shingles.groupBy("node").count(), "node", "left"
    )
    sets_with_counts = sets_with_counts.withColumn(
        "common", col("size") - zeroifnull("count")
    ).drop("count")
    return sets_with_counts.where(100 * col("common") >= percent * col("size"))


def _pair_by_centrality(members: DataFrame) -> DataFrame:
    """Pair each set with the highest-centrality set in any of its buckets."""
    bucket_centres = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("centre")
    )
    node_centres = (
        join_lookup(members, bucket_centres, ["bucket"])
        .groupBy("node")
        .agg(F.max("centre")["node"].alias("centre"))
    )
    endpoints = least("node", "centre").alias("source"), greatest(
        "node", "centre"
    ).alias("target")
    return node_centres.where("node != centre").select(*endpoints)


def _verify_similarity(
    pairs: DataFrame, candidate_sets: DataFrame, percent: int
) -> DataFrame:
    for endpoint in ("source", "target"):
        pairs = join_lookup(
            pairs,
            candidate_sets.select("node", col("shingles").alias(f"{endpoint}_set")),
            {"node": col(endpoint)},
        )
    intersection_size = F.size(array_intersect("source_set", "target_set")).cast("long")
    total_size = F.size("source_set").cast("long") + F.size("target_set")
    return pairs.select(
        "source",
        "target",
        ((100 + percent) * intersection_size >= percent * total_size).alias("similar"),
    )


def _unresolved_bucket_members(
    members: DataFrame, labels: DataFrame, block_sets: int
) -> DataFrame:
    """Return the members of buckets that span several components, each assigned to a ``block``.

    ``meets`` is the number of blocks a member must be compared with. The blocks of a bucket's largest component are
    numbered last and need not be compared with each other.
    """
    members = members.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    counts_by_bucket = members.groupBy("bucket", "component").count().groupBy("bucket")
    bucket_stats = counts_by_bucket.agg(
        F.max(struct("count", "component")).alias("largest"),
        F.sum("count").alias("total"),
    )
    members = join_lookup(
        members, bucket_stats.where("total > largest.count"), ["bucket"]
    )

    in_largest = col("component") == col("largest.component")
    n_largest_blocks = ceil(col("largest.count") / block_sets)
    n_other_blocks = ceil((col("total") - col("largest.count")) / block_sets)
    node_hash = xxhash64("node")
    block = when(
        in_largest, n_other_blocks + pmod(node_hash, n_largest_blocks)
    ).otherwise(pmod(node_hash, n_other_blocks))
    n_blocks_to_compare = n_other_blocks + when(in_largest, 0).otherwise(
        n_largest_blocks
    )
    return members.withColumns({"block": block, "meets": n_blocks_to_compare}).drop(
        "largest", "total", "centrality"
    )


def _find_closest_pairs(members: DataFrame, percent: int, quota: int) -> DataFrame:
    replicated = members.withColumn(
        "other", explode(sequence(lit(0), col("meets") - 1))
    )
    tiles = replicated.withColumns(
        {"low_block": least("block", "other"), "high_block": greatest("block", "other")}
    )
    tiles = (
        tiles.drop("meets", "other")
        .repartition(*_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, "block", "node")
    )
    neighbours = tiles.mapInArrow(
        partial(_search_tiles, percent, quota), "node long, partner long, distance long"
    )
    return top_per_group(
        neighbours.distinct(), ["node"], ["distance", "partner"], quota
    )


def _search_tiles(
    percent: int, quota: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's nearest neighbours in other components, after pruning with two exact bounds on the overlap."""
    for tiles in rebatch_by_group(batches, _TILE_KEY_COLUMNS, 4096):
        columns = {
            name: tiles[name].to_numpy()
            for name in tiles.column_names
            if name != "parity"
        }
        node, component, size, common = (
            columns[name] for name in ("node", "component", "size", "common")
        )
        parity = (
            Ragged.of_bytes(tiles["parity"])
            .values.view(np.uint64)
            .reshape(len(tiles), -1)
        )
        for left, right in _pairs_in_tiles(columns):
            total_size = size[left] + size[right]
            is_candidate = (100 + percent) * np.minimum(
                common[left], common[right]
            ) >= percent * total_size
            is_candidate &= component[left] != component[right]
            left = left[is_candidate]
            right = right[is_candidate]
            total_size = total_size[is_candidate]
            distance = np.bitwise_count(parity[left] ^ parity[right]).sum(
                axis=1, dtype=np.int64
            )
            close_pairs = np.flatnonzero(
                (100 + percent) * distance <= (100 - percent) * total_size
            )
            close_pairs = close_pairs[
                np.lexsort(
                    (node[right[close_pairs]], distance[close_pairs], left[close_pairs])
                )
            ]
            top_k = close_pairs[
                Ragged.ranges(0, run_lengths(left[close_pairs])).values < quota
            ]
            if len(top_k):
                yield pa.record_batch(
                    dict(
                        node=node[left[top_k]],
                        partner=node[right[top_k]],
                        distance=distance[top_k],
                    )
                )


def _pairs_in_tiles(
    columns: dict[str, np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices to compare: all pairs in a single-block tile, otherwise the cross product of its two blocks."""

    def get_run_ends(*names: str) -> np.ndarray:
        sizes = run_lengths(*(columns[name] for name in names))
        return np.repeat(np.cumsum(sizes), sizes)

    rows = np.arange(len(columns["node"]))
    first_partner = np.where(
        columns["low_block"] == columns["high_block"],
        rows + 1,
        get_run_ends(*_TILE_KEY_COLUMNS, "block"),
    )
    n_partners = get_run_ends(*_TILE_KEY_COLUMNS) - first_partner
    for chunk in bounded_slices(n_partners, _PAIR_BATCH_SIZE):
        yield np.repeat(rows[chunk], n_partners[chunk]), Ragged.ranges(
            first_partner[chunk], n_partners[chunk]
        ).values
