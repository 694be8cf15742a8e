"""Shared Spark helpers for corpus operators: word splitting, row keys, salting, sampling, checkpoints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.operators.groups import lookup_join
from talkgauge.sources.workspace import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_SALT = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Pack each input row into a ``row`` struct, alongside its ``doc_id``, ``text`` and a ``row_key``.

    The key is never null and distinguishes rows that differ in any column, so it can serve as a join
    key back to the source row even when ids are null or duplicated. The struct prevents name
    collisions between the input's other columns and an operator's own.
    """
    packed = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    fingerprint = F.xxhash64("text", F.to_json(F.col("row").dropFields("text")))
    return packed.withColumn(
        "row_key", F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(fingerprint))
    )


def row_sort_keys() -> list[Column]:
    """Return sort keys that order rows by ``doc_id``, nulls last, with ``row_key`` as the tiebreaker."""
    return [
        F.col("doc_id").isNull().alias("has_no_id"),
        F.col("doc_id"),
        F.col("row_key"),
    ]


def join_source_rows(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each row of ``df`` to its source ``row`` in ``docs``, deduplicated on ``row_key``."""
    return df.join(
        with_row_key(docs).select("row_key", "row").dropDuplicates(["row_key"]),
        "row_key",
    )


def _explode_n_times(n_rows: Column) -> Column:
    return F.explode(F.sequence(F.lit(1), n_rows))


def _replicate_skewed_rows(skewed: DataFrame, key: str) -> DataFrame:
    """Replicate each row ``n_repeats`` times, repartitioning on a ``bundle`` salt before the full explode."""
    n_repeats = F.col("n_repeats")
    salt = F.explode(F.sequence(F.lit(0), n_repeats - 1, F.lit(ROWS_PER_SALT)))
    salted = skewed.withColumn("bundle", salt).repartition(key, "bundle")
    return salted.select(
        "*",
        _explode_n_times(F.least(n_repeats - F.col("bundle"), F.lit(ROWS_PER_SALT))),
    )


def replicate_rows(counts: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``n_repeats`` copies of the matching ``docs`` row for each ``row_key`` in ``counts``."""
    n_repeats = F.col("n_repeats")
    unskewed = join_source_rows(
        counts.filter(n_repeats.between(1, ROWS_PER_SALT)), docs
    )
    replicated = unskewed.select("row", _explode_n_times(n_repeats)).select("row")
    skewed = counts.filter(n_repeats > ROWS_PER_SALT)
    if not skewed.isEmpty():
        replicated = replicated.unionByName(
            _replicate_skewed_rows(join_source_rows(skewed, docs), "row_key").select(
                "row"
            )
        )
    return replicated.select("row.*")


def with_salt(df: DataFrame, key: str) -> DataFrame:
    """Add a ``bundle`` salt column that splits duplicate rows into groups of at most :data:`ROWS_PER_SALT`.

    Rows with the same ``key`` are identical, so a content hash cannot spread them across partitions.
    Instead, the rare keys above the limit are aggregated to one row and a count, then replicated
    again with a salt.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("n_repeats"))
    skewed_keys = materialize(
        counts.filter(F.col("n_repeats") > ROWS_PER_SALT), "crowds"
    )
    with_default_salt = df.withColumn("bundle", F.lit(0).cast("long"))
    if skewed_keys.isEmpty():
        return with_default_salt
    # Spark can reuse a shuffle that follows this aggregate, but not one that follows dropDuplicates.
    first_values = (
        F.first(name).alias(name) for name in [*df.columns, "n_repeats"] if name != key
    )
    salted = _replicate_skewed_rows(
        lookup_join(df, skewed_keys, [key]).groupBy(key).agg(*first_values), key
    ).select(with_default_salt.columns)
    return with_default_salt.join(skewed_keys, key, "left_anti").unionByName(salted)


def sample_by_hash(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return up to ``size`` rows with the lowest hashes, in hash order, regardless of partitioning.

    A hash threshold filters out nearly all other rows first, because a plain limit would collect
    ``size`` rows from every task.
    """
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    fraction = (size + 6 * size**0.5 + 6) / max(df.count(), 1)
    return df.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(size)


def checkpoint_and_free_shuffle(df: DataFrame, name: str) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder and immediately delete its upstream shuffle files.

    Spark otherwise retains them until the next garbage collection, so successive shuffles of the
    whole corpus would accumulate on the executors' disks.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
