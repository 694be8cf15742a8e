"""Tag co-occurrence, centrality and clustering, and related videos based on shared top tags."""

import json
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkgauge.operators.frames import CHUNK_KEYS, VIDEO_KEYS
from talkgauge.operators.graphs import connected_components, page_rank
from talkgauge.operators.groups import lookup_join, top_k
from talkgauge.operators.panels import POSITION_TAGS, TOP_TAGS, top_tags
from talkgauge.operators.tags import distinct_chunk_tags
from talkgauge.sources.workspace import checkpoint

TAGS_PER_TILE = 512


def _tag_pairs_per_chunk(chunk_tags: DataFrame, tile_size: int) -> DataFrame:
    """Return the pairs of distinct tags in each chunk, with ``tag_a`` < ``tag_b``.

    A 15-word chunk normally has only a few tags, and every pair is emitted. To handle skew from bad
    data, the tags of an oversized chunk are hashed into tiles of about ``tile_size`` tags, and each
    pair of tiles is processed as a separate group.
    """
    n_tiles = F.col("tiles")
    tile = F.col("tile")
    other_tile = F.col("other")
    skewed_chunks_df = (
        chunk_tags.groupBy(*CHUNK_KEYS)
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
        .filter(n_tiles > 1)
    )
    tile_pairs_df = (
        lookup_join(chunk_tags, skewed_chunks_df, CHUNK_KEYS, "left")
        .fillna({"tiles": 1})
        .withColumn("tile", F.pmod(F.xxhash64("tag"), n_tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .groupBy(
            *CHUNK_KEYS,
            F.least(tile, other_tile).alias("low"),
            F.greatest(tile, other_tile).alias("high"),
        )
        .agg(
            F.collect_list(F.when(tile <= other_tile, F.col("tag"))).alias("left"),
            F.collect_list(F.when(tile >= other_tile, F.col("tag"))).alias("right"),
        )
    )
    return (
        tile_pairs_df.withColumn("x", F.explode("left"))
        .withColumn("y", F.explode("right"))
        .filter((F.col("low") < F.col("high")) | (F.col("x") < F.col("y")))
        .select(
            "doc_id",
            F.least("x", "y").alias("tag_a"),
            F.greatest("x", "y").alias("tag_b"),
        )
    )


def cooccurrence(mentions: DataFrame, tile_size: int = TAGS_PER_TILE) -> DataFrame:
    """Return the chunk count, video count and ``lift`` for each pair of tags that co-occur in a chunk."""
    chunk_tags_df = distinct_chunk_tags(mentions)
    pairs_df = (
        _tag_pairs_per_chunk(chunk_tags_df, tile_size)
        .groupBy("tag_a", "tag_b")
        .agg(
            F.count("*").alias("n_chunks"), F.count_distinct("doc_id").alias("n_videos")
        )
    )
    tag_counts_df = chunk_tags_df.groupBy("tag").agg(F.count("*").cast("double"))
    total_df = (
        chunk_tags_df.select(*CHUNK_KEYS)
        .distinct()
        .agg(F.count("*").cast("double").alias("all_chunks"))
    )
    joined_df = lookup_join(pairs_df, total_df, [])
    for side in "ab":
        joined_df = lookup_join(
            joined_df,
            tag_counts_df.toDF(f"tag_{side}", f"size_{side}"),
            [f"tag_{side}"],
        )
    lift = F.col("n_chunks") * F.col("all_chunks") / (F.col("size_a") * F.col("size_b"))
    return joined_df.select(*pairs_df.columns, lift.alias("lift"))


def centrality(mentions: DataFrame) -> DataFrame:
    """Return the degree (``n_links``) and weighted PageRank of each tag in the co-occurrence graph."""
    edges_df = (
        _tag_pairs_per_chunk(distinct_chunk_tags(mentions), TAGS_PER_TILE)
        .groupBy("tag_a", "tag_b")
        .count()
    )
    return page_rank(edges_df.toDF("a", "b", "weight")).toDF(
        "tag", "n_links", "centrality"
    )


def _tag_lists(video_tags: DataFrame) -> DataFrame:
    return video_tags.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("tag")).alias("tags")
    )


def _explode_subsets(tag_lists: DataFrame, size: int, max_tags: int) -> DataFrame:
    """Explode each sorted ``tags`` array (at most ``max_tags`` long) into one row per ``subset`` of ``size``."""
    index_combinations = F.from_json(
        F.lit(json.dumps(list(combinations(range(max_tags), size)))),
        "ARRAY<ARRAY<INT>>",
    )
    indices, tags = F.col("choice"), F.col("tags")
    return (
        tag_lists.filter(F.array_size(tags) >= size)
        .withColumn("choice", F.explode(index_combinations))
        .filter(indices[size - 1] < F.array_size(tags))
        .withColumn("subset", F.array(*(tags[indices[i]] for i in range(size))))
    )


def cluster_tags_into_themes(
    mentions: DataFrame, top_n: int = POSITION_TAGS, inverse_threshold: int = 5
) -> DataFrame:
    """Cluster the videos' top tags, returning each tag's ``n_videos``, ``theme`` and ``theme_size``.

    Only each video's ``top_n`` tags are considered. Two tags are linked if the Jaccard similarity of
    their video sets is at least ``1 / inverse_threshold``. A theme is a connected component, named after
    its lexicographically first tag. The number of tag pairs per video is bounded, so the cost is linear.
    """
    tag_lists_df = checkpoint(_tag_lists(top_tags(mentions, VIDEO_KEYS, top_n)))
    tag_counts_df = (
        tag_lists_df.select(F.explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(F.count("*").alias("n_videos"))
    )
    pairs_df = (
        _explode_subsets(tag_lists_df, 2, top_n)
        .groupBy(F.col("subset")[0].alias("a"), F.col("subset")[1].alias("b"))
        .agg(F.count("*").alias("both"))
    )
    for side in "ab":
        pairs_df = lookup_join(pairs_df, tag_counts_df.toDF(side, f"n_{side}"), [side])
    union_size = F.col("n_a") + F.col("n_b") - F.col("both")
    components_df = checkpoint(
        connected_components(
            pairs_df.filter(F.col("both") * inverse_threshold >= union_size)
        )
    )
    themes_df = components_df.groupBy("component").agg(
        F.min("node").alias("theme"), F.count("*").alias("theme_size")
    )
    tag_themes_df = lookup_join(
        components_df, themes_df, ["component"]
    ).withColumnRenamed("node", "tag")
    return tag_counts_df.join(tag_themes_df, "tag", "left").select(
        "tag",
        "n_videos",
        F.coalesce("theme", "tag").alias("theme"),
        F.coalesce("theme_size", F.lit(1)).alias("theme_size"),
    )


def related_videos(mentions: DataFrame, min_shared: int = 3, k: int = 5) -> DataFrame:
    """For each video, return up to ``k`` others that share at least ``min_shared`` of its top tags.

    Each subset of ``min_shared`` top tags is a blocking key: two videos are related if and only if
    they share a block. Candidates are capped at ``k + 1`` per block, which either covers the whole
    block or is enough to give every member ``k`` matches. A video therefore gets ``k`` results whenever
    it has that many related videos, and the cost stays linear even if most videos are duplicates.
    """
    top_tags_df = top_tags(mentions, VIDEO_KEYS, TOP_TAGS).select("doc_id", "tag")
    shared_tags_df = top_tags_df.groupBy("tag").count().filter(F.col("count") > 1)
    tag_lists_df = checkpoint(
        _tag_lists(lookup_join(top_tags_df, shared_tags_df, ["tag"]))
    )
    # Key each subset by a 128-bit hash, which is much cheaper to sort and shuffle than the tag array.
    block_keys = {
        name: F.xxhash64(F.lit(name), "subset") for name in ("high_bits", "low_bits")
    }
    block_members_df = (
        _explode_subsets(tag_lists_df, min_shared, TOP_TAGS)
        .withColumns(block_keys)
        .select(*block_keys, "doc_id")
    )
    block_candidates_df = (
        top_k(block_members_df, list(block_keys), [F.col("doc_id")], k + 1, "place")
        .groupBy(*block_keys)
        .agg(F.collect_list("doc_id").alias("offered"))
        .filter(F.array_size("offered") > 1)
    )
    candidate_pairs_df = (
        lookup_join(block_members_df, block_candidates_df, list(block_keys))
        .select("doc_id", F.explode("offered").alias("related_doc_id"))
        .filter(F.col("doc_id") != F.col("related_doc_id"))
        .distinct()
    )
    selected_df = top_k(
        candidate_pairs_df, VIDEO_KEYS, [F.col("related_doc_id")], k, "place"
    ).join(tag_lists_df, "doc_id")
    joined_df = lookup_join(
        selected_df,
        tag_lists_df.toDF("related_doc_id", "related_tags"),
        ["related_doc_id"],
    )
    n_shared = F.array_size(F.array_intersect("tags", "related_tags"))
    return joined_df.select("doc_id", "related_doc_id", n_shared.alias("n_shared"))
