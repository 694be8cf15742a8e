"""Quality rules with a verdict per host, in built-in expressions only.

Rules of thumb catch the worst documents (Rae et al., 2021). A host whose documents mostly fail them
is rarely worth keeping at all, but a raw failure rate says little about a host with three pages.
So each rate is shrunk towards the mean of all hosts with a beta prior that is fitted to them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.arrays import bind_once, indices_where
from talkgauge.llm.corpus import WORD, text_or_empty, words
from talkgauge.operators.frames import with_pushdown_barrier
from talkgauge.operators.groups import lookup_join
from talkgauge.sources.workspace import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class RuleThresholds:
    """The limits beyond which a document, or a whole host, fails."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_repeated_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5
    # The prior weighs as much as this many documents, at least and at most.
    prior_strength: tuple[float, float] = (2.0, 1000.0)


def _count_covered_words(tokens: Column, firsts: Column) -> Column:
    """How many words lie in the windows, starting at ``firsts``, that equal another of them."""

    def described(first: Column) -> Column:
        content = F.concat_ws(
            " ", *(tokens[first + shift] for shift in range(REPEAT_WINDOW))
        )
        return F.struct(content.alias("content"), first.alias("first"))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(no: Column) -> Column:
            return ordered[no]["content"].isin(
                *(F.get(ordered, no + step)["content"] for step in (-1, 1))
            )

        return F.sort_array(
            F.transform(
                indices_where(ordered, has_twin), lambda no: ordered[no]["first"]
            )
        )

    def union_size(starts: Column) -> Column:
        own = F.transform(
            starts,
            lambda start, no: F.least(
                F.get(starts, no + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    return bind_once(
        bind_once(F.sort_array(F.transform(firsts, described)), repeated_starts),
        union_size,
    )


def _count_repeated_words(tokens: Column) -> Column:
    """How many words lie in a window that occurs twice or more in the text.

    Distinct hashes prove that there is none, which spares most texts the comparison of windows.
    """
    firsts = F.sequence(F.lit(0), F.size(tokens) - REPEAT_WINDOW)

    def window_hashes(hashes: Column) -> Column:
        return F.transform(
            firsts,
            lambda no: F.xxhash64(
                *(hashes[no + shift] for shift in range(REPEAT_WINDOW))
            ),
        )

    distinct = F.array_distinct(
        bind_once(F.transform(tokens, lambda token: F.xxhash64(token)), window_hashes)
    )
    n_windows = F.size(tokens) - REPEAT_WINDOW + 1
    may_repeat = F.when(n_windows > 1, F.size(distinct) < n_windows)
    return F.when(may_repeat, _count_covered_words(tokens, firsts)).otherwise(0)


def text_metrics(text: Column) -> Column:
    """A struct of the counts that the rules read, taken over the whole text.

    ``n_lines`` counts the lines with a word, and ``n_dup_lines`` those equal to an earlier one.
    """

    def measured(tokens: Column, lines: Column) -> Column:
        plain = F.regexp_replace(text, f"[{SYMBOLS}]+", "")
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.octet_length(text) - F.octet_length(plain),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bind_once(
        words(text),
        lambda tokens: bind_once(filled, lambda lines: measured(tokens, lines)),
    )


def _rule_failure_columns(rules: RuleThresholds) -> dict[str, Column]:
    """From the measures: whether length or repetition fail, and the names of all rules that do."""
    n_words, (shortest, longest) = F.col("n_words"), rules.mean_word_length
    tests = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "repeated_lines": F.col("n_dup_lines")
        > rules.max_repeated_line_share * F.col("n_lines"),
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
        "word_length": ~F.col("word_chars").between(
            shortest * n_words, longest * n_words
        ),
    }
    return {
        "base_failed": tests["too_short"] | tests["repeated_words"],
        "failed_rules": F.array_compact(
            F.array(*(F.when(test, name) for name, test in tests.items()))
        ),
    }


def _estimate_beta_prior(
    hosts: DataFrame, rules: RuleThresholds
) -> tuple[float, float]:
    """The mean and strength of the beta distribution of true failure rates, by moments.

    Under that model, a host's observed rate has the variance ``m (1 - m) (1/n + r (1 - 1/n))``,
    where ``m`` is the mean, ``n`` its number of documents, and ``r`` is ``1 / (1 + strength)``.
    """
    rate = F.col("host_failures") / F.col("host_docs")
    mean, variance, noise = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("host_docs"))
    ).first()
    weakest, strongest = rules.prior_strength
    if mean is None:
        return 0.0, strongest
    excess = variance - mean * (1 - mean) * noise
    strength = (
        mean * (1 - mean) * (1 - noise) / excess - 1 if excess > 1e-12 else strongest
    )
    return round(mean, 12), round(min(max(strength, weakest), strongest), 6)


def compute_host_verdicts(
    judged: DataFrame, rules: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Per ``host`` of rows with ``failed_rules``: its counts, shrunk ``host_rate`` and ``host_blocked``."""
    totals = F.count("*").alias("host_docs"), F.count_if(
        F.size("failed_rules") > 0
    ).alias("host_failures")
    hosts = materialize(
        judged.filter(F.col("host").isNotNull()).groupBy("host").agg(*totals), "hosts"
    )
    mean, strength = _estimate_beta_prior(hosts, rules)
    rate = (F.col("host_failures") + mean * strength) / (F.col("host_docs") + strength)
    return hosts.withColumns(
        {"host_rate": rate, "host_blocked": rate > rules.max_host_failure_rate}
    )


def _apply_rules(
    docs: DataFrame, host: Column | str, rules: RuleThresholds, carry: str
) -> DataFrame:
    """The ``carry`` columns as a struct ``row``, beside its measures, failures and host verdict."""
    host = F.col(host) if isinstance(host, str) else host
    rows = docs.select(F.struct(carry).alias("row"), host.alias("host"), "text")
    rows = with_pushdown_barrier(rows, "measures", text_metrics(text_or_empty()))
    measured = rows.select("row", "host", "measures.*")
    judged = materialize(measured, "measures").withColumns(_rule_failure_columns(rules))
    joined = lookup_join(
        judged, compute_host_verdicts(judged, rules), ["host"], "left"
    ).fillna({"host_blocked": False})
    return joined.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~F.col("host_blocked")
    )


def evaluate_host_rules(
    docs: DataFrame,
    host: Column | str = "source",
    rules: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Per input row: ``doc_id``, its measures and failed rules, its host's verdict, and ``kept``.

    ``host`` names a column or computes the domain from a URL. A document is kept if it fails no
    rule and its host is not blocked. Failures are counted before the shuffle and the join back can
    be split, so one host may hold most of the corpus.

    A null or empty text has no words and fails as too short. A text of any length is measured
    whole. A row without a host is judged by the rules alone, and has null host counts. A value
    exactly at a limit passes. Every row counts, also a repeated one or one without an id. Other
    columns are ignored.
    """
    return (
        _apply_rules(docs, host, rules, "doc_id").select("row.doc_id", "*").drop("row")
    )


def drop_failing_documents(
    docs: DataFrame,
    host: Column | str = "source",
    rules: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """The rows that :func:`judge_by_host` keeps, with all their columns."""
    return _apply_rules(docs, host, rules, "*").filter("kept").select("row.*")
