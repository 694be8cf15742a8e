"""Find, sort, format and redact text spans using only built-in expressions.

A span has a ``kind``, a ``start`` and an ``end``. Offsets are zero-based code point positions, and the
end is exclusive. No function rescans the text for each span, so they scale to long texts with many spans.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from talkgauge.functions.arrays import slice_inclusive, bind_once

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(SPANS_SCHEMA)


def _prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array in O(log n) doubling steps."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda total, i: merge(total, F.coalesce(F.get(acc, i - stride), F.lit(0))),
        )

    return bind_once(
        values,
        lambda array: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array)))), array, scan_step
        ),
    )


def find_spans(
    text: Column, pattern: str, classify: Callable[[Column], Column]
) -> Column:
    """Return spans for the leftmost non-overlapping matches of ``pattern``, with kinds assigned by ``classify``.

    A match with a null kind is dropped and not searched for nested matches. Offsets are derived from
    the lengths of the matches and the gaps between them, and are computed only if a match is kept.
    """

    def locate_matches(matches: Column, kinds: Column) -> Column:
        segment_lengths = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )

        def build_spans(ends: Column) -> Column:
            return F.transform(
                matches,
                lambda match, i: F.struct(kinds[i], ends[i] - F.length(match), ends[i]),
            )

        all_spans = bind_once(_prefix_scan(segment_lengths, add), build_spans).cast(
            SPANS_SCHEMA
        )
        has_valid_match = F.exists(kinds, lambda kind: kind.isNotNull())
        return F.when(
            has_valid_match, F.filter(all_spans, lambda span: span["kind"].isNotNull())
        ).otherwise(empty_spans())

    def classify_and_locate(matches: Column) -> Column:
        return bind_once(
            F.transform(matches, lambda match: classify(match)),
            lambda kinds: locate_matches(matches, kinds),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), classify_and_locate)


@dataclass(frozen=True)
class Detector:
    """A regex for one ``kind`` of span, and a predicate that validates each match.

    ``clues`` is a substring prefilter: every match contains one, so the regex is skipped for texts with none.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = Column.isNotNull
    clues: Sequence[str] = ("",)

    def spans(self, text: Column) -> Column:
        """Return the spans of the accepted matches in ``text``."""
        matched_spans = find_spans(
            text, self.pattern, lambda match: F.when(self.accepts(match), self.kind)
        )
        passes_prefilter = F.exists(
            F.lit(list(self.clues)), lambda substring: text.contains(substring)
        )
        return F.when(passes_prefilter, matched_spans).otherwise(empty_spans())


def concat_and_sort_spans(*span_arrays: Column) -> Column:
    """Concatenate span arrays and sort by start offset, preserving input order on ties."""
    indexed_spans = F.transform(
        F.concat(*span_arrays),
        lambda span, i: F.struct(span["start"], i, span.alias("span")),
    )
    return F.sort_array(indexed_spans)["span"]


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Keep only the spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[kind]``. Spans must be sorted by start; overlapping spans are merged."""

    def build_redacted_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.when(
                start < end,
                F.array_join(slice_inclusive(characters, start, end - 1), ""),
            )

        def render_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.format_string("[%s]", span["kind"])
            return F.when(
                previous_end <= span["start"],
                F.concat_ws("", slice_text(previous_end, span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, render_segment),
            slice_text(F.array_max(max_ends), F.size(characters)),
        )

    running_max_ends = _prefix_scan(spans["end"], F.greatest)
    redacted_text = bind_once(
        F.split(text, ""),
        lambda characters: bind_once(
            running_max_ends, lambda max_ends: build_redacted_text(characters, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted_text).otherwise(text)
