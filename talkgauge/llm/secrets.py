"""Secret scanning with known patterns and sliding-window entropy, using only built-in expressions.

A key without a recognizable name or prefix still has high entropy. Every long run of key characters
is a candidate. Unless it matches the allow-list, it is reported when the Shannon entropy of any
sliding window reaches the threshold for its character class. Rows are processed independently, so
there is no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.arrays import bind_once, indices
from talkgauge.llm.corpus import text_or_empty
from talkgauge.llm.spans import Detector, find_spans, concat_and_sort_spans

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Known patterns: a value assigned to a credential-like name, a cloud access key, and a long hex string.
DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 8,
        ":=",
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}", clues=["AKIA"]),
    Detector("hex", "[0-9a-f]{32,}"),
)

WINDOW = 20
CANDIDATE_PATTERN = f"[A-Za-z0-9+/_-]{{{WINDOW},}}={{0,2}}"


@dataclass(frozen=True)
class CharacterClass:
    """An ``alphabet``, its entropy threshold ``min_bits`` (per character), and the span ``kind`` to report."""

    kind: str
    alphabet: str
    min_bits: float


# Narrowest first. A random window of 20 characters has about 3.35, 3.75, 3.75 and 4.05 bits per character.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 3.0),
    CharacterClass("entropy_base32", "A-Z0-9=", 3.5),
    CharacterClass("entropy_base36", "a-z0-9=", 3.5),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_=-", 3.8),
)

# Patterns for high-entropy candidates that are not secrets.
ALLOW_LIST = (
    r"^[0-9/_-]+$",  # numbers and dates
    r"^[A-Z/_-]+$",  # constants and all-caps text
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,5}(?![a-z])|[/_+-])++[0-9]{0,4}$",  # words and identifiers
    r"^(?:(?:[A-Z]?[a-z]*+[0-9]*+|[A-Z]++[0-9]*+)(?:[/_+-]|$))++$",  # paths and slugs
    r"^(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity digests
    r"(?i)example|placeholder|abcdefgh|01234567",  # placeholders and character sequences
)


def max_window_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """Return the maximum entropy, in bits per character, over all sliding windows of an ASCII string.

    With character counts ``c``, a window's entropy is ``log2(window) - sum(c * log2(c)) / window``.
    Each step changes two counts, so only two terms of the sum need updating. The counts are stored
    as the character codes of a string, so one can be replaced without rebuilding an array.
    """
    if not 0 < window < 128:
        raise ValueError("The window must have 1 to 127 characters.")

    def entropy_term(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def update_count(state: Column, code: Column, delta: int) -> Column:
        def apply_delta(count: Column) -> Column:
            counts = F.overlay(state["counts"], F.char(count + delta), code)
            return make_state(
                counts,
                state["total"] - entropy_term(count) + entropy_term(count + delta),
                state["lowest"],
            )

        return bind_once(F.ascii(F.substring(state["counts"], code, 1)), apply_delta)

    def scan_windows(codes: Column) -> Column:
        def advance_window(acc: Column, i: Column) -> Column:
            def update_min_total(state: Column) -> Column:
                min_total = F.least(
                    state["lowest"], F.when(i >= window - 1, state["total"])
                )
                return make_state(state["counts"], state["total"], min_total)

            after_eviction = F.when(
                i >= window, update_count(acc, codes[i - window], -1)
            ).otherwise(acc)
            return bind_once(
                bind_once(
                    after_eviction, lambda state: update_count(state, codes[i], 1)
                ),
                update_min_total,
            )

        initial_state = make_state(
            F.repeat(F.char(F.lit(0)), 127), F.lit(0.0), F.lit(None).cast("double")
        )
        return (
            log2(window)
            - F.aggregate(indices(codes), initial_state, advance_window)["lowest"]
            / window
        )

    return bind_once(
        F.transform(F.split(candidate, ""), lambda character: F.ascii(character)),
        scan_windows,
    )


def _classify_by_entropy(
    candidate: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """Return the kind of the narrowest matching class, or null if allow-listed or below its entropy threshold."""

    def match_class(char_class: CharacterClass) -> Column:
        class_struct = F.struct(
            F.lit(char_class.kind).alias("kind"),
            F.lit(char_class.min_bits).alias("min_bits"),
        )
        return F.when(candidate.rlike(f"^[{char_class.alphabet}]+$"), class_struct)

    is_allowed = F.lit(False)
    for pattern in allow_list:
        is_allowed |= candidate.rlike(pattern)
    narrowest_class = F.coalesce(*map(match_class, classes))
    return F.when(
        ~is_allowed,
        bind_once(
            narrowest_class,
            lambda c: F.when(max_window_entropy(candidate) >= c["min_bits"], c["kind"]),
        ),
    )


def _drop_redundant_entropy_spans(
    pattern_spans: Column, entropy_spans: Column
) -> Column:
    """Return ``entropy_spans`` without those that are a suffix of one of the ``pattern_spans``."""

    def add_sort_keys(spans: Column, is_entropy_span: bool) -> Column:
        flag = F.lit(is_entropy_span).alias("is_random")
        return F.transform(
            spans,
            lambda s: F.struct(
                s["end"].alias("end"), s["start"].alias("start"), flag, s.alias("span")
            ),
        )

    def keep_longest_entropy_spans(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda s, i: s["is_random"]
            & ~s["end"].eqNullSafe(F.get(sorted_spans, i - 1)["end"]),
        )

    sorted_by_end = F.sort_array(
        F.concat(
            add_sort_keys(pattern_spans, False), add_sort_keys(entropy_spans, True)
        )
    )
    return bind_once(sorted_by_end, keep_longest_entropy_spans)["span"]


def scan_secrets(
    docs: DataFrame,
    allow_list: Sequence[str] = ALLOW_LIST,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
) -> DataFrame:
    """Add a ``spans`` column with each row's secrets, sorted by start offset; see ``spans.redact_spans``.

    Matches of known patterns are always reported; ``allow_list`` only suppresses entropy-based
    findings. Spans with the same start offset follow the order of :data:`DETECTORS`.

    Null or empty text yields no spans, and long text is never truncated. Rows are scanned
    independently, so null ids and duplicate rows need no special handling. Other columns pass through.
    """
    text = text_or_empty()
    entropy_spans = find_spans(
        text,
        CANDIDATE_PATTERN,
        lambda candidate: _classify_by_entropy(candidate, classes, allow_list),
    )
    pattern_spans = F.concat(*(detector.spans(text) for detector in DETECTORS))
    return docs.withColumn(
        "spans",
        bind_once(
            pattern_spans,
            lambda spans: concat_and_sort_spans(
                spans, _drop_redundant_entropy_spans(spans, entropy_spans)
            ),
        ),
    )
