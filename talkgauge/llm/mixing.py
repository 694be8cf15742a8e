"""Mix sources to target weights by balanced sampling with the cube method (Deville and Tillé, 2004).

A source sampled at a rate of 1.4 contributes every document once, plus a second copy with
probability 0.4. Independent draws would miss the target because long documents add variance. The
*flight phase* instead runs a random walk on the inclusion probabilities, preserving the expected
word and document counts, until nearly all are 0 or 1. The *landing phase* rounds the rest.

Each source is processed in blocks of bounded size. Undecided rows are regrouped into fewer blocks
at the next level, so even a large source takes only a few passes and is never collected in one task.
"""

from collections.abc import Sequence
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talkgauge.llm.corpus import (
    with_row_key,
    replicate_rows,
    text_or_empty,
    with_salt,
    words,
)
from talkgauge.operators.frames import union_by_name
from talkgauge.operators.groups import lookup_join
from talkgauge.sources.workspace import materialize

BLOCK_DOCS = 1024
LANDING_DOCS = 8

_PROBABILITY_EPSILON = 1e-9
# monotonically_increasing_id() stores the row number in this many low bits, below the partition ID.
_ROW_NUMBER_BITS = 33


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    indexed_sources = materialize(
        sorted_sources.withColumn("place", F.monotonically_increasing_id()), "sources"
    )
    indexed_sources = indexed_sources.withColumn(
        "part", F.shiftright("place", _ROW_NUMBER_BITS)
    )
    partition_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = (
        indexed_sources.groupBy("part")
        .count()
        .select("part", partition_offset.alias("before"))
    )
    rank = F.col("before") + F.col("place") % 2**_ROW_NUMBER_BITS
    return indexed_sources.join(offsets, "part").select(
        "source", F.lit(list(cycle))[rank % len(cycle)].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_repeats: float
) -> DataFrame:
    """Return ``n_docs``, ``source_size`` and the ``target`` word count for each ``source``.

    The budget, ``budget_share`` times the total size, is allocated by ``weight``. Each target is capped
    at ``max_repeats`` times its source's size, and the excess is redistributed by weight (water-filling).
    Every target is thus ``min(cap, level * weight)``, so only the shared ``level`` has to be solved for.
    """
    source_totals = sizes.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    positive_weights = weights.filter(F.col("weight") > 0)
    source_weights = positive_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        lookup_join(source_totals, source_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        ),
        "source-sizes",
    )
    weight = F.col("weight")
    cap = float(max_repeats) * F.col("source_size")
    level, n_capped = 0.0, None
    while True:
        is_capped = level * weight >= cap
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level_expr = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, weight))
        )
        next_level, next_n_capped = sources.agg(
            next_level_expr, F.count_if(is_capped)
        ).first()
        if next_level is None or next_n_capped == n_capped:
            return sources.withColumn("target", F.least(level * weight, cap)).drop(
                "weight"
            )
        level = max(level, next_level)
        n_capped = next_n_capped


def _fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        (probs > _PROBABILITY_EPSILON) & (probs < 1 - _PROBABILITY_EPSILON)
    )


def flight(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    max_undecided: int = 2,
) -> np.ndarray:
    """Run the flight phase until at most ``max_undecided`` inclusion probabilities are fractional.

    Preserves each probability's expected value, their sum and their size-weighted sum. Two constraints
    on three documents leave one free direction, the cross product of (1, 1, 1) and their sizes. Disjoint
    triples are updated together, each moving along its own direction until a probability is 0 or 1.
    """
    probs = probs.copy()
    while len(undecided := _fractional_indices(probs)) > max_undecided:
        n_triples = min(len(undecided) // 3, len(undecided) - max_undecided)
        triples = undecided[: 3 * n_triples].reshape(n_triples, 3)
        direction = np.cross(np.ones(3), sizes[triples])
        direction[~direction.any(axis=1)] = (1, -1, 0)
        triple_probs = probs[triples]
        with np.errstate(divide="ignore"):
            forward_step = (
                np.where(direction > 0, 1 - triple_probs, triple_probs)
                / np.abs(direction)
            ).min(axis=1)
            backward_step = (
                np.where(direction > 0, triple_probs, 1 - triple_probs)
                / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(n_triples) * (forward_step + backward_step) < backward_step,
            forward_step,
            -backward_step,
        )
        probs[triples] = triple_probs + step[:, None] * direction
    rounded = probs.round()
    rounded[undecided] = probs[undecided]
    return rounded


def landing(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the landing phase, rounding the few remaining fractional probabilities to 0 or 1.

    Picks the rounding with the smallest size-weighted error among those within one document of
    the expected count.
    """
    undecided = _fractional_indices(probs)
    roundings = rng.permutation(
        np.array(list(product((0.0, 1.0), repeat=len(undecided))))
    )
    errors = roundings - probs[undecided]
    cost = np.where(
        np.abs(errors.sum(axis=1)) <= 1, np.abs(errors @ sizes[undecided]), np.inf
    )
    rounded = probs.copy()
    rounded[undecided] = roundings[cost.argmin()]
    return rounded


def _sample_block(block: pa.Table) -> pa.Table:
    """Run the flight phase on a block, longest documents first, then landing if it is the source's only block."""
    block = block.sort_by(
        [("size", "descending"), ("ticket", "ascending"), ("copies", "ascending")]
    )
    rng = np.random.default_rng(block["ticket"][0].as_py() % 2**64)
    sizes = block["size"].to_numpy().astype(float)
    probs, whole_copies = np.modf(block["copies"].to_numpy())
    probs = flight(probs, sizes, rng, LANDING_DOCS)
    if block["n_blocks"][0].as_py() == 1:
        probs = landing(probs, sizes, rng)
    return block.set_column(
        block.column_names.index("copies"), "copies", pa.array(whole_copies + probs)
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return the number of ``copies`` to sample of each input row and the resulting word count, ``taken``.

    The output also includes ``doc_id``, ``row_key``, ``source``, ``size`` in words, and the source's
    ``source_size`` and ``target``; see :func:`compute_source_targets`. A source's sampled word count
    differs from its target by at most half its longest document. The sample is deterministic for the
    given rows and ``seed``, regardless of row order or partitioning.

    A null source is treated like any other. Sources with no positive weight or no words contribute
    nothing. Null or empty text has size 0, and documents are never truncated. Duplicate rows and rows
    with null or duplicate IDs are each sampled separately. Other columns are ignored.
    """
    if block_docs < 2 * LANDING_DOCS:
        raise ValueError(f"A block must hold at least {2 * LANDING_DOCS} documents.")
    word_count = F.size(words(text_or_empty())).cast("long")
    sizes = materialize(
        with_row_key(docs).select(
            "doc_id", "row_key", "row.source", word_count.alias("size")
        ),
        "sizes",
    )
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = compute_source_targets(sizes, weights, budget_share, max_repeats)
    undecided = lookup_join(with_salt(sizes, "row_key"), targets, ["source"])
    undecided = undecided.withColumns(
        {"copies": sampling_rate, "n_blocks": F.ceil(F.col("n_docs") / block_docs)}
    )

    decided_dfs = []
    is_decided = F.col("copies") == F.floor("copies")
    for level in count():
        seeded_hash = F.xxhash64(F.lit(seed), F.lit(level), "row_key", "bundle")
        blocks = undecided.withColumns(
            {"ticket": seeded_hash, "block": F.pmod(seeded_hash, "n_blocks")}
        )
        sampled = blocks.groupBy("source", "block").applyInArrow(
            _sample_block, blocks.schema.toNullable()
        )
        sampled = materialize(sampled, "flight")
        decided_dfs.append(sampled.filter(is_decided))
        next_n_blocks = F.ceil(F.col("n_blocks") * LANDING_DOCS / block_docs)
        undecided = sampled.filter(~is_decided).withColumn("n_blocks", next_n_blocks)
        if undecided.isEmpty():
            break
    copies = F.col("copies").cast("int")
    metadata_cols = *sizes.columns, "source_size", "target"
    return union_by_name(*decided_dfs).select(
        *metadata_cols, copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating each row of ``docs`` as specified in ``plan``, keeping all columns."""
    return replicate_rows(
        plan.groupBy("row_key").agg(F.sum("copies").alias("n_repeats")), docs
    )
