"""Look up the terms of each row in a term table, such as a lexicon, a gazetteer or word vectors."""

import json
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkgauge.operators.frames import drop_nulls
from talkgauge.operators.groups import lookup_join

MAX_INLINE_TERMS = 100_000
MAX_INLINE_ENTRY_BYTES = 1024
MAX_BROADCAST_BYTES = 256 * 2**20

_TERMS_PER_SLOT = 4
_ROW_OVERHEAD_BYTES = 64


def with_embedding(
    df: DataFrame,
    word_vectors: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the ``embedding`` of each row's ``term``, or null if the term is out of vocabulary.

    The vectors are broadcast if their estimated size is within ``max_broadcast_bytes``. Otherwise both
    sides are shuffled, and adaptive query execution splits the partitions skewed by very common words.
    """
    row_bytes = (
        F.octet_length("term") + 4 * F.array_size("embedding") + _ROW_OVERHEAD_BYTES
    )
    estimated_bytes = word_vectors.agg(F.sum(row_bytes)).first()[0] or 0
    vectors = drop_nulls(word_vectors, "term").select("term", "embedding")
    if estimated_bytes <= max_broadcast_bytes:
        return df.join(F.broadcast(vectors), "term", "left").select(
            *df.columns, "embedding"
        )
    return lookup_join(df, vectors.hint("merge"), ["term"], "left")


class TermDictionary:
    """A lookup table with two columns: a unique ``term`` and its value.

    Up to ``max_inline_terms`` entries are inlined into the query plan as a literal, so lookups need
    no join and the texts are never shuffled. A larger table, or one with an entry larger than
    :data:`MAX_INLINE_ENTRY_BYTES`, falls back to a join, which gives the same result.
    """

    def __init__(self, entries: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS):
        self.entries = entries
        self.max_inline_terms = max_inline_terms
        (self._value,) = (field for field in entries.schema if field.name != "term")

    @classmethod
    def of(
        cls, spark: SparkSession, entries: Mapping[str, object], value_ddl: str
    ) -> "TermDictionary":
        """Build a dictionary from a mapping. ``value_ddl`` declares the value column, e.g. 'weight INT'."""
        name, _, sql_type = value_ddl.partition(" ")
        mapping = F.from_json(
            F.lit(json.dumps(dict(entries))), f"MAP<STRING, {sql_type}>"
        )
        return cls(
            spark.range(1, numPartitions=1).select(
                F.explode(mapping).alias("term", name)
            )
        )

    def map_values(
        self, func: Callable[[Column], Column], output_col: str
    ) -> "TermDictionary":
        """Return a dictionary with ``func`` applied to each value, which is cheaper than once per lookup."""
        mapped = self.entries.select(
            "term", func(F.col(self._value.name)).alias(output_col)
        )
        return TermDictionary(mapped, self.max_inline_terms)

    @property
    def is_inline(self) -> bool:
        """Whether lookups use an inlined literal rather than a join."""
        return self._slots is not None

    def translate(
        self,
        df: DataFrame,
        items: Column,
        output_col: str,
        key_func: Callable[[Column], Column] = lambda item: item,
        result_func: Callable[[Column, Column], Column] = lambda item, value: value,
    ) -> DataFrame:
        """Add the array ``output_col`` with the value of each element of ``items``, or null if not found.

        ``key_func`` derives the lookup term from an item, and ``result_func`` builds the output element
        from the item and its value. Both run in the same pass over the array as the lookup.
        """

        def map_items(lookup: Callable[[Column], Column]) -> Column:
            return F.transform(
                items, lambda item: result_func(item, lookup(key_func(item)))
            )

        if self.is_inline:
            return df.withColumn(output_col, map_items(self._inline_value))
        joined = self._with_known_terms(
            df, F.transform(items, lambda item: key_func(item))
        )
        return joined.withColumn(
            output_col, map_items(lambda term: F.col("_known")[term])
        ).drop("_known")

    @cached_property
    def _slots(self) -> list[dict] | None:
        """The entries in hash buckets, or None if too large to inline. Spark map lookups are linear scans."""
        entry = F.struct("term", self._value.name, F.hash("term"))
        small_entry = F.when(
            F.octet_length(F.to_json(entry)) <= MAX_INLINE_ENTRY_BYTES, entry
        )
        entries = [
            item
            for (item,) in self.entries.select(small_entry).take(
                self.max_inline_terms + 1
            )
        ]
        if len(entries) > self.max_inline_terms or None in entries:
            return None
        buckets = [
            {} for _ in range(2 ** (len(entries) // _TERMS_PER_SLOT).bit_length())
        ]
        for term, value, term_hash in entries:
            if term is not None:
                buckets[term_hash & (len(buckets) - 1)][term] = value
        return buckets

    def _inline_value(self, term: Column) -> Column:
        buckets = F.from_json(
            F.lit(json.dumps(self._slots, ensure_ascii=False, separators=(",", ":"))),
            f"ARRAY<MAP<STRING, {self._value.dataType.simpleString()}>>",
        )
        return F.get(buckets, F.hash(term).bitwiseAND(len(self._slots) - 1))[term]

    def _with_known_terms(self, df: DataFrame, terms: Column) -> DataFrame:
        """Add ``_known``, a term-to-value map of the row's terms that are in the dictionary."""
        # Use a content hash as the join key. Unlike a generated id, it is stable across task retries.
        keyed = df.withColumn("_terms", terms).withColumn(
            "_key", F.sha2(F.to_json("_terms"), 256)
        )
        entry = F.struct("term", self._value.name)
        row_terms = keyed.select(
            "_key", F.explode(F.array_distinct("_terms")).alias("term")
        )
        matched = (
            lookup_join(row_terms, drop_nulls(self.entries, "term"), ["term"])
            .groupBy("_key")
            .agg(F.map_from_entries(F.collect_set(entry)).alias("_known"))
        )
        return lookup_join(keyed.drop("_terms"), matched, ["_key"], "left").drop("_key")
