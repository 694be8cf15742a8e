"""Allow or block URLs by host and path, using a Bloom filter cascade instead of a join.

Each URL is expanded into a few candidate rules: every host suffix combined with every path prefix,
limited to the lengths that occur in the rules. The candidate keys of the whole corpus form the
cascade's universe, which makes lookups exact. Pages are never shuffled, so skew towards one host
adds no cost.
"""

from math import ceil
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.llm.batches import counts_to_offsets
from talkgauge.llm.cascade import (
    BloomLevel,
    build_cascade,
    cascade_contains,
    key_hashes,
)
from talkgauge.operators.frames import with_pushdown_barrier
from talkgauge.sources.workspace import materialize

VERDICTS = ("allow", "block")
# Maximum rules per cascade (about 64 MB). Only the cascade is broadcast.
MAX_CASCADE_RULES = 8_000_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; '' if absent."""
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; '' if the URL is null or lacks ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def _count_host_labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _candidate_rules(shapes: list[tuple[int, int, str]]) -> Column:
    """Build the candidate rules for ``host`` and ``path`` from shapes of (label count, path length, verdict).

    Struct fields are ordered by precedence, so the maximum struct is the highest-priority rule.
    """
    host, path = F.col("host"), F.col("path")

    def is_applicable(shape: Column) -> Column:
        return (shape["n_labels"] <= _count_host_labels(host)) & (
            shape["length"] <= F.length(path)
        )

    def build_rule(shape: Column) -> Column:
        suffix = F.call_function(
            "substring_index", host, F.lit("."), -shape["n_labels"]
        )
        prefix = F.left(path, shape["length"])
        return F.struct(
            (F.length(suffix) + shape["length"]).alias("length"),
            shape["verdict"].alias("verdict"),
            shape["n_labels"].alias("n_labels"),
            F.concat(suffix, prefix).alias("rule"),
            *key_hashes(suffix, prefix, shape["verdict"]),
        )

    field_types = {"n_labels": "int", "length": "int", "verdict": "string"}
    columns = (
        F.lit([shape[i] for shape in shapes]).cast(f"array<{data_type}>").alias(name)
        for i, (name, data_type) in enumerate(field_types.items())
    )
    return F.transform(F.filter(F.arrays_zip(*columns), is_applicable), build_rule)


def _with_best_rule(
    urls_df: DataFrame, candidates: Column, rule_keys_df: DataFrame, universe_size: int
) -> DataFrame:
    """Update each URL's ``best`` rule if a higher-priority candidate exists in ``rule_keys_df``."""
    levels = build_cascade(
        rule_keys_df, urls_df.select(F.inline(candidates)), universe_size
    )
    broadcast_levels = urls_df.sparkSession.sparkContext.broadcast(
        [tuple(level) for level in levels]
    )

    @F.arrow_udf("array<boolean>")
    def probe_cascade(high: pa.Array, low: pa.Array) -> pa.Array:
        cascade = [BloomLevel(*level) for level in broadcast_levels.value]
        flags = cascade_contains(
            cascade, high.flatten().to_numpy(), low.flatten().to_numpy()
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(high.value_lengths().to_numpy()), flags
        )

    probed_df = with_pushdown_barrier(urls_df, "possible", candidates)
    probed_df = probed_df.withColumn(
        "flags", probe_cascade("possible.high", "possible.low")
    )
    matched_rules = F.filter("possible", lambda _, i: F.col("flags")[i])
    return probed_df.withColumn(
        "best", F.greatest("best", F.array_max(matched_rules))
    ).drop("possible", "flags")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_cascade_rules: int = MAX_CASCADE_RULES,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for the ``url`` of each page.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` (allow or block). A rule matches its host and
    all subdomains if the URL's path starts with the rule's path. The longest rule takes precedence; ties
    go to block, then to the longer host. More than ``max_cascade_rules`` rules are applied in batches.

    An unmatched URL gets a null rule and the ``default`` verdict. So does a URL that is null or lacks
    ``://``, whose host and path are empty. URL length is not limited. Rules with no host or an unknown
    verdict are ignored, and a null path matches every path. Duplicate rules have no extra effect,
    and duplicate pages are preserved. Other columns pass through.
    """
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    verdict = F.col("verdict")
    shape = F.struct(
        _count_host_labels(host).alias("n_labels"),
        F.length(path).alias("length"),
        verdict,
    )
    valid_rules_df = rules.filter((host != "") & verdict.isin(*VERDICTS))
    rule_keys_df = materialize(
        valid_rules_df.select(shape.alias("shape"), *key_hashes(host, path, verdict)),
        "url-rules",
    )
    n_rules, shapes = rule_keys_df.agg(
        F.count("*"), F.sort_array(F.collect_set("shape"))
    ).first()
    candidates = _candidate_rules(shapes)
    universe_size = pages.count() * len(shapes)

    url_parts = url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias(
        "path"
    )
    urls_df = pages.select(
        F.struct("*").alias("row"), *url_parts, F.lit(None).alias("best")
    )
    n_batches = max(1, ceil(n_rules / max_cascade_rules))
    for batch_id in range(n_batches):
        batch_df = rule_keys_df.filter(F.pmod("high", F.lit(n_batches)) == batch_id)
        urls_df = _with_best_rule(
            materialize(urls_df, "urls") if batch_id else urls_df,
            candidates,
            batch_df,
            universe_size,
        )

    row = F.col("row").withField("host", F.col("host")).withField("path", F.col("path"))
    row = row.withField("rule", F.col("best.rule"))
    row = row.withField("verdict", F.coalesce("best.verdict", F.lit(default)))
    return urls_df.select(row.alias("row")).select("row.*")
