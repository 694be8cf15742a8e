"""Near-duplicate detection by exact Jaccard join on word shingles (grouped prefix join, Bouros et al., 2012).

1. Shingles in each set are sorted by ascending frequency, and identical sets are deduplicated.
2. Sets with the same size and prefix form a group, and only groups are indexed.
3. Groups that share a prefix shingle get the same blocking key (``site``). The key comes from the most
   central group containing the shingle, so near duplicates share one block instead of one per shingle.
4. Within a block, group pairs are pruned by size and positional filters. Candidates are expanded into
   set pairs and verified unless already connected. Each task emits only a spanning forest.

Large blocks are split into bounded slices, and the block's most central set (the anchor) is replicated
to each. Sets connected to the anchor need no further comparison with each other. Only the rest are
compared with the other slices, tile by tile, so connectivity is preserved and a cluster of near
duplicates takes linear work.

To get the similar pairs themselves, use :func:`similarity_join`, which verifies every candidate pair.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.llm import batches
from talkgauge.llm.corpus import (
    join_source_rows,
    row_sort_keys,
    checkpoint_and_free_shuffle,
)
from talkgauge.llm.shingle_sets import BLOCK_BYTES, build_ordered_shingle_sets
from talkgauge.operators.frames import union_by_name
from talkgauge.operators.graphs import connected_components
from talkgauge.operators.groups import lookup_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SLICE_MEMBERS = 96

# When sizing slices, a set counts as one extra member for each multiple of this many shingles.
_SHINGLES_PER_MEMBER = 8192


def _meets_threshold(overlap, size_sum, threshold: Fraction):
    """Check the Jaccard threshold given two sets' overlap and summed sizes. Accepts arrays or columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


class _Tile:
    """The sets (members) compared in one task. Each group's first member represents it in the filter."""

    def __init__(self, members: pa.Table, threshold: Fraction):
        hashes, self._n_shared = batches.from_binary(members["shared"], np.int64)
        distinct_hashes, self._codes = np.unique(hashes, return_inverse=True)
        self._threshold = threshold
        self._n_codes = len(distinct_hashes)
        self._starts = batches.counts_to_offsets(self._n_shared)
        self.sizes = members["size"].to_numpy()
        self._group = (
            members["group_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        )

        _, representatives = np.unique(self._group, return_index=True)
        n_prefix = members["n_prefix"].to_numpy()[representatives]
        prefix_indices = batches.concat_ranges(self._starts[representatives], n_prefix)
        self._prefix_codes = self._codes[prefix_indices]
        self._prefix_starts = batches.counts_to_offsets(n_prefix)
        self._room = (
            np.repeat(self._starts[representatives + 1], n_prefix) - prefix_indices
        )
        self._group_sizes = self.sizes[representatives]
        self._known_partners = {}

    def _partners(self, group: int) -> np.ndarray:
        """Return a mask of the members that pass the positional filter against ``group``.

        Two groups overlap by at most the shorter of their suffixes from the first common shingle.
        """
        if group not in self._known_partners:
            suffix_lengths = np.zeros(self._n_codes, np.int64)
            prefix_slice = slice(*self._prefix_starts[group : group + 2])
            suffix_lengths[self._prefix_codes[prefix_slice]] = self._room[prefix_slice]
            min_suffix_lengths = np.minimum(
                suffix_lengths[self._prefix_codes], self._room
            )
            max_overlap = np.maximum.reduceat(
                min_suffix_lengths, self._prefix_starts[:-1]
            )
            size_sum = self._group_sizes + self._group_sizes[group]
            self._known_partners[group] = _meets_threshold(
                max_overlap, size_sum, self._threshold
            )[self._group]
        return self._known_partners[group]

    def links(
        self, member: int, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and overlaps of the members in ``candidate_mask`` that match ``member``."""
        candidates = np.flatnonzero(
            self._partners(self._group[member]) & candidate_mask
        )
        if not len(candidates):
            return candidates, candidates
        has_shingle = np.zeros(self._n_codes, bool)
        n_shared = self._n_shared[candidates]
        has_shingle[self._codes[self._starts[member] : self._starts[member + 1]]] = True
        hits = has_shingle[
            self._codes[batches.concat_ranges(self._starts[candidates], n_shared)]
        ]
        overlaps = np.add.reduceat(
            hits, batches.counts_to_offsets(n_shared)[:-1], dtype=np.int64
        )
        is_match = _meets_threshold(
            overlaps, self.sizes[candidates] + self.sizes[member], self._threshold
        )
        return candidates[is_match], overlaps[is_match]


def _merge_component_labels(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Merge the ``label`` of each member flagged in ``probes`` with the labels of its matches."""
    members = members.sort_by(
        [
            ("is_anchor", "descending"),
            ("group_id", "ascending"),
            ("set_id", "ascending"),
        ]
    )
    tile = _Tile(members, threshold)
    encoded_labels = members["label"].combine_chunks().dictionary_encode()
    label_codes = encoded_labels.indices.to_numpy().copy()
    is_unvisited = np.ones(len(members), bool)
    for member in np.flatnonzero(members["probes"].to_numpy()):
        is_unvisited[member] = False
        matches, _ = tile.links(
            member, is_unvisited & (label_codes != label_codes[member])
        )
        if len(matches):
            codes_to_merge = label_codes[np.append(matches, member)]
            label_codes[np.isin(label_codes, codes_to_merge)] = codes_to_merge.min()
    assignments = members.select(["site", "set_id", "anchor", "weight"])
    return assignments.append_column(
        "label", encoded_labels.dictionary.take(label_codes)
    )


def _find_tile_pairs(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Match each member against its ``other_slice``, emitting each pair once, smaller ``set_id`` first."""
    members = members.sort_by("set_id")
    tile = _Tile(members, threshold)
    member_indices = np.arange(len(members))
    pairs = []
    own_slice, other_slice = (
        members[name].to_numpy() for name in ("slice", "other_slice")
    )
    for member in member_indices:
        matches, overlaps = tile.links(
            member, (member_indices > member) & (own_slice == other_slice[member])
        )
        pairs.append([np.full(len(matches), member), matches, overlaps])
    a, b, overlap = np.hstack(pairs)
    return pa.table(
        {
            "set_a": members["set_id"].take(a),
            "set_b": members["set_id"].take(b),
            "overlap": overlap,
            "similarity": overlap / (tile.sizes[a] + tile.sizes[b] - overlap),
        }
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(10**6)


def _distinct_candidate_sets(sets: DataFrame) -> DataFrame:
    """Return the sets that could match another set, deduplicated by ``set_id``."""
    candidates = sets.filter(F.col("set_id").isNotNull())
    return checkpoint_and_free_shuffle(
        candidates.drop("doc_id", "row_key").dropDuplicates(["set_id"]), "distinct-sets"
    )


def _select_set_payload(members: DataFrame) -> DataFrame:
    return members.select(
        "set_id", "group_id", "size", "shared", F.size("prefix").alias("n_prefix")
    )


def _prefix_blocking_keys(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``set_id``'s distinct blocking keys (``site``), from prefix shingles that could match."""
    group_attributes = (
        F.first(name).alias(name) for name in ("size", "n_shared", "prefix")
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("n_members"), *group_attributes
    )
    postings = groups.select(
        "*", F.posexplode("prefix").alias("position", "shingle")
    ).drop("prefix")
    # The most central group has the lowest fraction of unshared shingles; a hash breaks ties.
    unshared_score = F.floor(255 * (1 - F.col("n_shared") / F.col("size")))
    centrality = F.shiftleft(unshared_score, 54) + F.shiftrightunsigned(
        F.xxhash64("group_id"), 10
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.sum("n_members").alias("n_holders"),
        F.min("size").alias("smallest"),
        F.min(centrality).alias("site"),
    )
    shared_postings = lookup_join(
        postings, shingle_stats.filter(F.col("n_holders") > 1), ["shingle"]
    )
    can_meet_threshold = _meets_threshold(
        F.col("n_shared") - F.col("position"),
        F.col("size") + F.col("smallest"),
        threshold,
    )
    group_blocking_keys = (
        shared_postings.filter(can_meet_threshold).select("group_id", "site").distinct()
    )
    weight = (1 + F.col("size") / _SHINGLES_PER_MEMBER).cast("long").alias("weight")
    weighted_members = members.select(
        "group_id", "set_id", weight, centrality.alias("centrality")
    )
    return checkpoint_and_free_shuffle(
        weighted_members.join(group_blocking_keys, "group_id").drop("group_id"),
        "visits",
    )


def _slice_id(n_slices_col: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), n_slices_col)


def _all_slice_ids(n_slices_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_slices_col) - 1)


def _find_component_edges(
    members: DataFrame, threshold: Fraction, slice_members: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that yield the same connected components as all similar pairs."""
    payload = _select_set_payload(members)
    is_anchor = F.col("set_id") == F.col("anchor")

    def merge_labels(tile: pa.Table) -> pa.Table:
        return _merge_component_labels(tile, threshold)

    def label_tiles(assignments: DataFrame, *tile_keys: str) -> DataFrame:
        tiles = (
            assignments.withColumn("is_anchor", is_anchor)
            .join(payload, "set_id")
            .groupBy("site", *tile_keys)
        )
        schema = "site long, set_id binary, anchor binary, weight long, label binary"
        return checkpoint_and_free_shuffle(
            tiles.applyInArrow(merge_labels, schema), "tiles"
        )

    def count_slices(weight: Column | str) -> Column:
        return F.ceil(F.sum(weight) / slice_members)

    blocking_keys = _prefix_blocking_keys(members, threshold)
    anchor = F.min(F.struct("centrality", "set_id"))["set_id"].alias("anchor")
    blocks = blocking_keys.groupBy("site").agg(
        anchor, count_slices("weight").alias("n_slices"), F.count("*").alias("n")
    )
    blocks = checkpoint_and_free_shuffle(
        blocks.filter(F.col("n") > 1).drop("n"), "sites"
    )
    slice_ids = F.when(is_anchor, _all_slice_ids("n_slices")).otherwise(
        F.array(_slice_id("n_slices"))
    )
    assignments = blocking_keys.join(blocks, "site").withColumn(
        "slice", F.explode(slice_ids)
    )
    labeled = label_tiles(
        assignments.withColumns({"label": F.col("set_id"), "probes": F.lit(True)}),
        "slice",
    )

    split_block_members = labeled.join(
        blocks.filter(F.col("n_slices") > 1).drop("anchor"), "site"
    ).filter(~is_anchor)
    is_unanchored = F.col("label") != F.col("anchor")
    unanchored_counts = (
        split_block_members.filter(is_unanchored)
        .groupBy("site")
        .agg(count_slices("weight").alias("n_stray_slices"))
    )
    unanchored_counts = checkpoint_and_free_shuffle(unanchored_counts, "strays")
    if not unanchored_counts.isEmpty():
        split_block_members = split_block_members.join(unanchored_counts, "site")
        probe_side = split_block_members.filter(is_unanchored).withColumn(
            "slice", F.explode(_all_slice_ids("n_slices"))
        )
        probe_side = probe_side.withColumns(
            {"stray_slice": _slice_id("n_stray_slices"), "probes": F.lit(True)}
        )
        build_side = split_block_members.withColumn(
            "stray_slice", F.explode(_all_slice_ids("n_stray_slices"))
        )
        build_side = build_side.withColumns(
            {"slice": _slice_id("n_slices"), "probes": F.lit(False)}
        )
        labeled = union_by_name(
            labeled,
            label_tiles(union_by_name(probe_side, build_side), "slice", "stray_slice"),
        )
    return labeled.select(F.col("set_id").alias("a"), F.col("label").alias("b"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
    slice_members: int = SLICE_MEMBERS,
) -> DataFrame:
    """Assign each input row to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``keep_key``.

    A document's set contains the 64-bit hashes of the distinct ``shingle_words``-word shingles in its
    full text, with A-Z lowercased. A shorter text forms a single shingle. Two documents match if their
    Jaccard similarity is at least ``threshold``, compared using integer arithmetic. ``component_id``
    is the smallest ``doc_id`` in the component, and ``keep_key`` is that row's key.

    Null, empty or blank text has an empty set and matches nothing. Null IDs sort last, so
    ``component_id`` is null only if every ID in the component is. Rows are compared individually:
    duplicate rows match each other, but sharing an ID is not a match. Other columns are ignored.
    """
    exact_threshold = _to_fraction(threshold)
    sets = build_ordered_shingle_sets(docs, shingle_words, exact_threshold, block_bytes)
    candidates = sets.filter(F.col("set_id").isNotNull())
    members = _distinct_candidate_sets(sets)
    components = connected_components(
        _find_component_edges(members, exact_threshold, slice_members)
    ).toDF("set_id", "component")

    sort_key = F.struct(*row_sort_keys())
    rows = candidates.select("doc_id", "row_key", "size", "set_id").join(
        components, "set_id", "left"
    )
    rows = checkpoint_and_free_shuffle(
        rows.withColumn("component", F.coalesce("component", "set_id")), "components"
    )
    representatives = rows.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("component_size")
    )
    singletons = sets.filter(F.col("set_id").isNull()).select(
        "doc_id", "size", sort_key.alias("first")
    )
    return union_by_name(
        lookup_join(rows, representatives, ["component"]),
        singletons.withColumn("component_size", F.lit(1)),
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "component_size",
        F.col("first.row_key").alias("keep_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest ID in each component from :func:`find_near_duplicates`.

    All columns are preserved. Rows without words are kept, but fully identical rows are deduplicated.
    """
    components = find_near_duplicates(docs, shingle_words, threshold)
    return join_source_rows(
        components.select(F.col("keep_key").alias("row_key")).distinct(), docs
    ).select("row.*")


class SimilarityJoinResult(NamedTuple):
    """All matches in a corpus. Rows with identical sets form a *class*, identified by its smallest ``doc_id``.

    ``pairs`` has one row per pair of matching classes: ``class_a``, ``class_b``, ``overlap`` and
    ``similarity``. ``membership`` has one row per input row: ``doc_id``, ``class_id`` and ``n_links``,
    the number of other rows it matches. When IDs are null or duplicated, use the digests
    ``set_a``, ``set_b`` and ``set_id`` to distinguish classes.
    """

    pairs: DataFrame
    membership: DataFrame


def _find_similar_set_pairs(
    members: DataFrame, threshold: Fraction, slice_members: int
) -> DataFrame:
    """Return the distinct pairs of matching sets. Each pair of slices in a block is a separate tile."""

    def find_pairs(tile: pa.Table) -> pa.Table:
        return _find_tile_pairs(tile, threshold)

    blocking_keys = _prefix_blocking_keys(members, threshold)
    blocks = blocking_keys.groupBy("site").agg(
        F.ceil(F.sum("weight") / slice_members).alias("n_slices")
    )
    assignments = lookup_join(blocking_keys, blocks, ["site"]).withColumn(
        "slice", _slice_id("n_slices")
    )
    assignments = assignments.withColumn(
        "other_slice", F.explode(_all_slice_ids("n_slices"))
    )
    tile_keys = {
        "low": F.least("slice", "other_slice"),
        "high": F.greatest("slice", "other_slice"),
    }
    tiles = (
        assignments.withColumns(tile_keys)
        .join(_select_set_payload(members), "set_id")
        .groupBy("site", *tile_keys)
    )
    pairs = tiles.applyInArrow(
        find_pairs, "set_a binary, set_b binary, overlap long, similarity double"
    )
    return checkpoint_and_free_shuffle(pairs.distinct(), "set-pairs")


def similarity_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
    slice_members: int = SLICE_MEMBERS,
) -> SimilarityJoinResult:
    """Return the pairs behind :func:`find_near_duplicates`, with similarities and per-row match counts.

    Exact duplicates are counted but never expanded into pairs. A cluster of near duplicates yields
    quadratically many pairs; that work is distributed across tiles, but components are far cheaper.

    Null, empty or blank text forms its own class with no matches. Text is never truncated, and the
    threshold is inclusive. Null IDs sort last, duplicate rows match each other, and other columns
    are ignored. Empty input produces two empty DataFrames.
    """
    exact_threshold = _to_fraction(threshold)
    sets = build_ordered_shingle_sets(docs, shingle_words, exact_threshold, block_bytes)
    rows = sets.filter(F.col("set_id").isNotNull()).select("doc_id", "set_id")
    classes = rows.groupBy("set_id").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("n_rows")
    )
    pairs = _find_similar_set_pairs(
        _distinct_candidate_sets(sets), exact_threshold, slice_members
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            classes.toDF(f"set_{side}", f"class_{side}", f"n_{side}"),
            [f"set_{side}"],
        )

    neighbor_counts = (
        pairs.select(f"set_{src}", f"n_{dst}").toDF("set_id", "n_rows")
        for src, dst in ("ab", "ba")
    )
    aggregations = F.min("class_id").alias("class_id"), (F.sum("n_rows") - 1).alias(
        "n_links"
    )
    rows_with_counts = lookup_join(
        rows,
        union_by_name(classes, *neighbor_counts).groupBy("set_id").agg(*aggregations),
        ["set_id"],
    )
    singletons = sets.filter(F.col("set_id").isNull()).select(
        "doc_id", F.col("doc_id").alias("class_id")
    )
    return SimilarityJoinResult(
        pairs.select("class_a", "class_b", "overlap", "similarity", "set_a", "set_b"),
        union_by_name(rows_with_counts, singletons)
        .fillna({"n_links": 0})
        .select("doc_id", "class_id", "n_links", "set_id"),
    )
