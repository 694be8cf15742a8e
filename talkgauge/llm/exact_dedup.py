"""Exact deduplication by most-significant-digit radix partitioning.

All texts start in one group. Each pass splits every group on the next block of bytes, the radix
*digit*, until the group has one member or its texts are exhausted. Texts still grouped together at
that point are byte-for-byte identical, so no digest is computed and hash collisions cannot occur.

The digit width grows geometrically: most texts are unique after the first pass, and three passes
cover 135 kB. Each pass pre-aggregates group sizes before its shuffle and assigns group ids with a
join whose skewed partitions Spark can split, so a heavily duplicated text causes no straggler task.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkgauge.llm.corpus import checkpoint_and_free_shuffle, text_or_empty
from talkgauge.operators.frames import union_by_name
from talkgauge.operators.groups import lookup_join

INITIAL_RADIX_BYTES = 128
RADIX_GROWTH_FACTOR = 32

_MAX_RADIX_BYTES = 2**24
_LEAF_KEY_COLUMNS = ["depth", "node"]


def _split_groups(active: DataFrame, digit_bytes: int) -> DataFrame:
    """Split each ``node`` on the next ``digit_bytes`` bytes of the remaining text in ``rest``.

    Rows found to be unique get a null ``node``. ``rest`` is kept only for rows that need another pass.
    """
    digit = F.substring("rest", 1, digit_bytes)
    suffix = F.substr("rest", F.lit(digit_bytes + 1))
    with_digit = active.select(
        "row", "node", digit.alias("digit"), suffix.alias("rest")
    )
    duplicate_prefixes = (
        with_digit.groupBy("node", "digit").count().filter(F.col("count") > 1)
    )
    # The generated ids are non-deterministic, so checkpoint them to keep them stable across task retries.
    child_nodes = checkpoint_and_free_shuffle(
        duplicate_prefixes.select(
            "node", "digit", F.monotonically_increasing_id().alias("child")
        ),
        "digits",
    )
    needs_next_pass = F.col("child").isNotNull() & (F.length("digit") == digit_bytes)
    assigned = with_digit.join(child_nodes, ["node", "digit"], "left").select(
        "row",
        F.monotonically_increasing_id().alias("row_no"),
        F.col("child").alias("node"),
        F.when(needs_next_pass, F.col("rest")).alias("rest"),
        needs_next_pass.alias("goes_on"),
    )
    return checkpoint_and_free_shuffle(assigned, "radix-pass")


def _assign_leaf_nodes(
    docs: DataFrame, carry: Sequence[str], first_digit_bytes: int, digit_growth: int
) -> DataFrame:
    """Return each ``row`` with the ``depth`` and ``node`` of its leaf; ``node`` is null for unique texts."""
    root_node = F.lit(0).cast("long").alias("node")
    active = docs.select(
        F.struct(*carry).alias("row"),
        root_node,
        text_or_empty().cast("binary").alias("rest"),
    )
    leaf_dfs = []
    for depth in count():
        assigned = _split_groups(
            active, min(first_digit_bytes * digit_growth**depth, _MAX_RADIX_BYTES)
        )
        leaf_dfs.append(
            assigned.filter(~F.col("goes_on")).select(
                "row", "row_no", "node", F.lit(depth).alias("depth")
            )
        )
        active = assigned.filter("goes_on")
        if active.isEmpty():
            return union_by_name(*leaf_dfs)


def _mark_duplicates(leaves: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``keep_id``, ``group_size`` and ``kept`` flag."""
    sort_key = F.struct("row.doc_id", "row_no")
    duplicates = leaves.filter(F.col("node").isNotNull())
    groups = duplicates.groupBy(*_LEAF_KEY_COLUMNS).agg(
        F.max(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    unique_rows = leaves.filter(F.col("node").isNull()).withColumns(
        {"keeper": sort_key, "group_size": F.lit(1)}
    )
    is_kept = F.col("keeper.row_no") == F.col("row_no")
    return union_by_name(
        lookup_join(duplicates, groups, _LEAF_KEY_COLUMNS), unique_rows
    ).select(
        "row",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        is_kept.alias("kept"),
    )


def find_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[str] = (),
    first_digit_bytes: int = INITIAL_RADIX_BYTES,
    digit_growth: int = RADIX_GROWTH_FACTOR,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns for each row.

    Exactly one row is kept per group of identical texts: the one with the largest ``doc_id``, which
    becomes the group's ``keep_id``. Texts are compared in full regardless of length, and a null text
    equals an empty one. Null ids sort lowest. Duplicate rows all count towards ``group_size``, and
    ties for the largest id are broken arbitrarily. Other columns not listed in ``carry`` are ignored.
    """
    marked = _mark_duplicates(
        _assign_leaf_nodes(docs, ["doc_id", *carry], first_digit_bytes, digit_growth)
    )
    return marked.select(
        "row.doc_id",
        "keep_id",
        "group_size",
        "kept",
        *(f"row.{name}" for name in carry),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, returning the rows that :func:`find_exact_duplicates` keeps, with all columns."""
    return (
        _mark_duplicates(
            _assign_leaf_nodes(docs, ["*"], INITIAL_RADIX_BYTES, RADIX_GROWTH_FACTOR)
        )
        .filter("kept")
        .select("row.*")
    )
