"""Line deduplication: keep only the first occurrence of each window of consecutive lines.

Menus, licences and quoted passages repeat as runs of lines, whereas a single repeated line is often
legitimate (Raffel et al., 2020). Only window hashes are shuffled to find duplicates. The first
occurrence is found with ``min``, which is pre-aggregated before the shuffle, and Spark can split
skewed partitions in the subsequent join, so a passage shared by most documents causes no stragglers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.arrays import bind_once, indices, indices_where
from talkgauge.llm.corpus import WHITE_SPACE, with_row_key, row_sort_keys
from talkgauge.operators.groups import lookup_join
from talkgauge.sources.workspace import materialize

WINDOW_LINES = 3

_HASH_KEY_COLUMNS = ["high", "low"]


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return the ``first_line``, ``last_line`` and 128-bit hash of each sliding window in the text."""

    def build_windows(lines: Column, nonblank_indices: Column) -> Column:
        def build_window(start: Column) -> Column:
            content = [
                lines[nonblank_indices[start + offset]]
                for offset in range(window_lines)
            ]
            hash_cols = (
                F.xxhash64(F.lit(name), *content).alias(name)
                for name in _HASH_KEY_COLUMNS
            )
            return F.struct(
                nonblank_indices[start].alias("first_line"),
                nonblank_indices[start + window_lines - 1].alias("last_line"),
                *hash_cols
            )

        return F.when(
            F.size(nonblank_indices) >= window_lines,
            F.transform(
                F.sequence(F.lit(0), F.size(nonblank_indices) - window_lines),
                build_window,
            ),
        )

    def hash_nonblank_windows(lines: Column) -> Column:
        return bind_once(
            indices_where(lines, lambda i: lines[i] != ""),
            lambda nonblank_indices: build_windows(lines, nonblank_indices),
        )

    return bind_once(
        F.transform(
            F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE))
        ),
        hash_nonblank_windows,
    )


def _find_duplicate_lines(rows: DataFrame, window_lines: int) -> DataFrame:
    """Return the ``removed_lines`` covered by duplicate windows, for each ``row_key`` that has any."""
    windows = rows.select(
        "doc_id", "row_key", F.inline(_hash_line_windows(F.col("text"), window_lines))
    )
    windows = materialize(windows, "line-windows").withColumn(
        "place", F.struct(*row_sort_keys(), "first_line")
    )
    window_stats = windows.groupBy(*_HASH_KEY_COLUMNS).agg(
        F.min("place").alias("earliest"), F.count("*").alias("n")
    )
    repeated_windows = lookup_join(
        windows, window_stats.filter(F.col("n") > 1).drop("n"), _HASH_KEY_COLUMNS
    )
    duplicates = repeated_windows.filter(F.col("place") != F.col("earliest"))
    line_numbers = F.array_distinct(
        F.flatten(F.collect_set(F.sequence("first_line", "last_line")))
    )
    return duplicates.groupBy("row_key").agg(
        F.sort_array(line_numbers).alias("removed_lines")
    )


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate line windows from ``text`` and add the 0-based line numbers as ``removed_lines``.

    A window is ``window_lines`` consecutive non-blank lines, compared after trimming whitespace. Its
    first occurrence is determined by ``doc_id`` and then line number. All lines covered by any
    later occurrence are removed, including repeats within the same document.

    Text that is null, empty or shorter than one window is unchanged. Text is never truncated, and
    becomes blank if it only repeats earlier documents. Null IDs sort last, and ties on ID are broken
    by a hash of the row's content. Fully identical rows are treated as one document and get the
    same result. Every input row is returned, and other columns pass through.
    """
    rows = with_row_key(docs)
    joined = lookup_join(
        rows.select("row_key", "row"),
        _find_duplicate_lines(rows, window_lines),
        ["row_key"],
        "left",
    )
    text = F.col("row.text")
    removed_lines = F.col("removed_lines")

    def join_remaining_lines(lines: Column) -> Column:
        return F.array_join(
            F.transform(
                F.array_except(indices(lines), removed_lines), lambda i: lines[i]
            ),
            "\n",
        )

    cleaned_text = F.when(removed_lines.isNull(), text).otherwise(
        bind_once(F.split(text, "\n"), join_remaining_lines)
    )
    removed_lines_or_empty = F.coalesce(removed_lines, F.array().cast("array<int>"))
    row = (
        F.col("row")
        .withField("text", cleaned_text)
        .withField("removed_lines", removed_lines_or_empty)
    )
    return joined.select(row.alias("row")).select("row.*")
