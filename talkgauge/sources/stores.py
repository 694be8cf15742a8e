"""Persistent tables with exactly-once loads.

Each load has an ID and is committed as a new folder by :func:`~files.publish`, so rerunning a job or
replaying a micro-batch creates no duplicates, and the cost of a load is proportional to its size.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talkgauge.functions.numbers import floor_div
from talkgauge.functions.payloads import UTC_TIMESTAMP_OPTIONS
from talkgauge.functions.times import period_index
from talkgauge.operators.groups import lookup_join
from talkgauge.sources import files
from talkgauge.sources.tables import MAX_BATCH_BYTES

FILE_FORMATS = ("parquet", "orc", "json", "avro")

IDS_PER_RANGE = 2**12
TIME_PER_RANGE = timedelta(minutes=10)
PARTS_PER_MERGE = 4

_N_CELLS = 2**20
_MAX_FILTER_CELLS = 4096
_ROW_GROUP_BYTES = 2**24
# Parquet skips whole pages. In a small load, a default page of 20,000 rows would span several sections.
_SECTION_PAGE_ROWS = 2**11
_GENERATION = re.compile(r"generation=(\d+)")
_PART = re.compile(r"loads-(\d{10})-(\d{10})-(.*)")


def id_range_bucket(name: str, width: int = IDS_PER_RANGE) -> Column:
    """Bucket an ID column by range. For IDs that increase over time, new rows fall into few buckets."""
    return floor_div(F.col(name), width)


def time_range_bucket(name: str, length: timedelta = TIME_PER_RANGE) -> Column:
    """Bucket a timestamp column into fixed-length intervals."""
    return period_index(F.col(name), length)


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    return df.select(
        *(
            F.col(column.name).cast(column.dataType)
            for column in StructType.fromDDL(schema)
        )
    )


def _create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))").limit(0)


@dataclass(frozen=True)
class Storage:
    """A Spark format and its options. File writes are exactly-once; other guarantees depend on the connector."""

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_files(self) -> bool:
        """Whether this is a file-based format."""
        return self.format in FILE_FORMATS

    def configure(self, reader_or_writer):
        """Set the format and options, overriding JSON's default truncation of timestamps to milliseconds."""
        defaults = UTC_TIMESTAMP_OPTIONS if self.format == "json" else {}
        return reader_or_writer.format(self.format).options(
            **{**defaults, **self.options}
        )


@dataclass(frozen=True, eq=False)
class AppendTable:
    """A table that batch and streaming jobs append to, laid out as ``generation=<number>/load=<id>``.

    Replacing the table starts a new generation, and only the latest one is read. Older generations
    remain until a retention job deletes them. Concurrent writes are not allowed during a replace.
    For non-file formats, the path is passed directly to the connector.
    """

    spark: SparkSession
    path: str
    schema: str
    storage: Storage = Storage()

    def generation(self) -> int:
        """Return the current generation, which is the number of times the table has been replaced."""
        names = files.list_names(self.spark, self.path) if self.storage.is_files else []
        matches = [
            _GENERATION.fullmatch(name)
            for name in names
            if not name.startswith(("_", "."))
        ]
        if not all(matches):
            raise ValueError(
                f"{self.path} holds files in another layout. Load them into a new table."
            )
        return max((int(match[1]) for match in matches), default=0)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if self.storage.is_files:
            files.make_folder(self.spark, self._folder(self.generation()))

    def append(self, df: DataFrame, load_id: str) -> bool:
        """Append the rows unless any generation already has this load. Return whether they were written."""
        if not self.storage.is_files:
            self._writer(df).mode("append").save(self.path)
            return True
        *old_paths, load_path = (
            self._load_folder(gen, load_id) for gen in range(self.generation() + 1)
        )
        is_new = not any(files.exists(self.spark, folder) for folder in old_paths)
        return is_new and files.publish(self.spark, load_path, self._writer(df).save)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        if not self.storage.is_files:
            raise ValueError(
                f"Only a table of files can be replaced, not one in {self.storage.format}."
            )
        folder = self._folder(self.generation() + 1)
        writer = self._writer(df)
        files.publish(
            self.spark,
            folder,
            lambda staging_path: writer.save(f"{staging_path}/load=+"),
        )

    def read(self) -> DataFrame:
        """Read all rows of the current generation."""
        if not self.storage.is_files:
            return _cast_to_schema(
                self.storage.configure(self.spark.read).load(self.path), self.schema
            )
        folder = self._folder(self.generation())
        return (
            self._read(folder)
            if files.exists(self.spark, folder)
            else _create_empty_df(self.spark, self.schema)
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows written by a single load."""
        return self._read(self._load_folder(self.generation(), load_id))

    def stream(self) -> DataFrame:
        """Stream the existing rows and all rows appended until the table is replaced."""
        self.create()
        reader = self.storage.configure(self.spark.readStream)
        if not self.storage.is_files:
            return _cast_to_schema(reader.load(self.path), self.schema)
        reader = reader.schema(self.schema).option(
            "maxBytesPerTrigger", MAX_BATCH_BYTES
        )
        return reader.load(self._folder(self.generation()), recursiveFileLookup=True)

    def _folder(self, generation: int) -> str:
        return f"{self.path}/generation={generation}"

    def _load_folder(self, generation: int, load_id: str) -> str:
        return f"{self._folder(generation)}/load={quote(load_id, safe='')}"

    def _writer(self, df: DataFrame):
        return self.storage.configure(_cast_to_schema(df, self.schema).write)

    def _read(self, folder: str) -> DataFrame:
        reader = self.storage.configure(self.spark.read).schema(self.schema)
        return reader.load(folder, recursiveFileLookup=True)


class _LoadSegment(NamedTuple):
    """A folder holding loads ``first`` through ``last``; ``load`` is the URL-encoded ID of the last one."""

    first: int
    last: int
    load: str

    def __str__(self) -> str:
        return f"loads-{self.first:010d}-{self.last:010d}-{self.load}"


class MergeOnReadTable:
    """A Parquet table that merges its loads on read with ``reduce``, e.g. to get the latest row per key.

    Each load is reduced on its own and appended as a segment. Every few loads, tiered compaction
    merges the newest segments, so write and read amplification are both logarithmic. Segments are
    sorted by hash buckets of the ``cells`` expressions, so Parquet statistics can skip data that a
    batch does not touch. The table supports a single writer and detects a retry of its latest load
    only, which is the one a stream replays.

    ``sections`` are non-null, low-cardinality key columns that distinguish row types. Segments are
    sorted by them first, so a read skips the other types regardless of how many buckets it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
        cells: Sequence[Column] = (),
        sections: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._reduce = lambda df: _cast_to_schema(reduce(df), schema)
        self._cells = {
            f"_cell{i}": F.pmod(F.xxhash64(expr), _N_CELLS)
            for i, expr in enumerate(cells)
        }
        self._sections = list(sections)
        self._own_folders: set[str] = set()

    def has_load(self, load_id: str) -> bool:
        """Return whether ``load_id`` is the table's latest load."""
        return any(
            segment.load == quote(load_id, safe="") for segment in self._parts()[-1:]
        )

    def n_loads(self) -> int:
        """Return the number of committed loads."""
        return max((segment.last for segment in self._parts()), default=0)

    def add(self, df: DataFrame, load_id: str) -> None:
        """Merge ``df`` into the table, unless ``load_id`` is already the latest load."""
        if not self.has_load(load_id):
            load_no = self.n_loads() + 1
            self._carry(load_no - 1)
            self._write(
                _LoadSegment(load_no, load_no, quote(load_id, safe="")),
                self._reduce(df),
            )

    def read(self, with_latest: bool = True) -> DataFrame:
        """Read the merged table, excluding the latest load if ``with_latest`` is false."""
        return self._reduced(
            self._parts()[: None if with_latest else -1], lambda df: df
        )

    def read_latest(self) -> DataFrame:
        """Read the reduced rows of the load that was just added."""
        return self._reduced(self._parts()[-1:], lambda df: df)

    def read_matching(
        self, lookup_df: DataFrame, keys: Sequence[str], with_latest: bool = True
    ) -> DataFrame:
        """Read the rows whose ``keys`` occur in ``lookup_df``, using a null-safe semi join.

        The ``keys`` must determine the values of the ``cells`` expressions.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return lookup_join(
                self._in_cells(df, lookup_df),
                lookup_df.select(*keys).distinct(),
                keys,
                "left_semi",
            )

        return self._reduced(
            self._parts()[: None if with_latest else -1], filter_by_keys
        )

    def superseded(self) -> list[str]:
        """List the folders made obsolete by compaction, for a retention job to delete.

        A running job deletes those it wrote itself one compaction later, when no reader needs them.
        """
        return sorted(
            f"{self.path}/{segment}"
            for segment in set(self._all_parts()) - set(self._parts())
        )

    def _in_cells(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Prune ``df`` to the sections in ``lookup_df``, and to its buckets unless there are too many."""
        bucket_sets = (
            F.slice(F.collect_set(expr), 1, _MAX_FILTER_CELLS + 1)
            for expr in self._cells.values()
        )
        values = lookup_df.agg(
            *bucket_sets, *(F.collect_set(name).alias(name) for name in self._sections)
        ).first()
        for name in self._sections:
            df = df.filter(F.col(name).isin(values[name]))
        for name, buckets in zip(self._cells, values[: len(self._cells)], strict=True):
            if len(buckets) <= _MAX_FILTER_CELLS:
                df = df.filter(f"{name} IN ({', '.join(map(str, buckets or [-1]))})")
        return df

    def _all_parts(self) -> list[_LoadSegment]:
        matches = filter(
            None, map(_PART.fullmatch, files.list_names(self.spark, self.path))
        )
        return [
            _LoadSegment(int(match[1]), int(match[2]), match[3]) for match in matches
        ]

    def _parts(self) -> list[_LoadSegment]:
        """Return the segments that have not been superseded by compaction, oldest first."""
        active: list[_LoadSegment] = []
        for segment in sorted(
            self._all_parts(), key=lambda segment: (segment.first, -segment.last)
        ):
            if not active or segment.last > active[-1].last:
                active.append(segment)
        return active

    def _reduced(
        self, segments: list[_LoadSegment], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not segments:
            return _create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(
            ", ".join([self.schema, *(f"{name} BIGINT" for name in self._cells)])
        )
        df = filter_fn(
            reader.parquet(*(f"{self.path}/{segment}" for segment in segments))
        ).drop(*self._cells)
        return self._reduce(df) if len(segments) > 1 else df

    def _carry(self, n_loads: int) -> None:
        tier_size = 1
        while n_loads and n_loads % (tier_size * PARTS_PER_MERGE) == 0:
            tier_size *= PARTS_PER_MERGE
        to_compact = [
            segment for segment in self._parts() if segment.first > n_loads - tier_size
        ]
        if len(to_compact) < 2:
            return
        for folder in self._own_folders.intersection(self.superseded()):
            files.remove_folder(self.spark, folder)
            self._own_folders.remove(folder)
        df = self._reduced(to_compact, lambda df: df)
        if self._cells:
            df = df.repartitionByRange(*self._cells.values(), F.xxhash64(*df.columns))
        self._write(to_compact[-1]._replace(first=to_compact[0].first), df)

    def _write(self, segment: _LoadSegment, df: DataFrame) -> None:
        if sort_columns := [*self._sections, *self._cells]:
            df = df.withColumns(self._cells).sortWithinPartitions(*sort_columns)
        folder = f"{self.path}/{segment}"
        writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        if self._sections:
            writer = writer.option("parquet.page.row.count.limit", _SECTION_PAGE_ROWS)
        if files.publish(self.spark, folder, writer.parquet):
            self._own_folders.add(folder)


class UpsertTable(MergeOnReadTable):
    """A table with one row per key, where each load upserts its rows by key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        cells: Sequence[Column] = (),
    ):
        def get_latest_per_key(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(*keys)
                .agg(F.max_by(F.struct("*"), "load_no").alias("row"))
                .select("row.*")
            )

        super().__init__(
            spark, path, f"{schema}, load_no BIGINT", get_latest_per_key, cells
        )

    def add(self, df: DataFrame, load_id: str) -> None:
        super().add(df.withColumn("load_no", F.lit(self.n_loads())), load_id)

    def read(self, with_latest: bool = True) -> DataFrame:
        return super().read(with_latest).drop("load_no")
