"""Named ``(spark, data_dir)`` queries that run each corpus operator on its full table with production settings."""

import os
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkgauge.llm import pii, secrets
from talkgauge.llm.corpus import text_or_empty
from talkgauge.llm.exact_dedup import find_exact_duplicates
from talkgauge.llm.host_rules import evaluate_host_rules
from talkgauge.llm.jaccard_join import find_near_duplicates
from talkgauge.llm.line_dedup import remove_repeated_lines
from talkgauge.llm.mixing import assign_cyclic_weights, plan_mix
from talkgauge.llm.packing import pack_documents
from talkgauge.llm.pii_examples import generate_synthetic_examples
from talkgauge.llm.quality_ranker import train_quality_ranker
from talkgauge.llm.spans import Detector, listed, filter_spans_by_kind
from talkgauge.llm.url_filter import apply_url_rules
from talkgauge.operators.frames import with_pushdown_barrier
from talkgauge.sources.tables import repartition_if_needed, get_table_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_REPEATS = 2

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

URL_RULES = (
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table, repartitioning a small file to use all cores."""
    path = get_table_path(data_dir, "documents")
    return repartition_if_needed(spark.read.parquet(path), path, "doc_id")


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the one-third holdout split reserved for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, excluding the holdout split."""
    return spark.read.parquet(get_table_path(data_dir, "labels")).filter(~is_held_out())


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Build the mixing plan for ``docs`` using the production source weights."""
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MIX_BUDGET_SHARE,
        MIX_MAX_REPEATS,
    )


def pack_production_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents using the production tokenizer in ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_file, END_OF_DOCUMENT_ID)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _build_span_report(scanned: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return each document's match count per detector, a SHA-256 of the regex matches, and all spans as a string."""
    kinds = [detector.kind for detector in detectors]
    spans = F.col("spans")
    return with_pushdown_barrier(scanned, "spans", spans).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(listed(filter_spans_by_kind(spans, *kinds)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line windows from each document and report the removed line numbers."""
    cleaned = remove_repeated_lines(_read_texts(spark, data_dir))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed_lines")
    line_numbers = F.array_join(
        F.col("removed_lines").cast("array<string>"), ","
    ).alias("removed_lines")
    return cleaned.select("doc_id", "text", n_removed, line_numbers)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document to meet the target source weights."""
    plan = plan_production_mix(
        read_documents(spark, data_dir).select("doc_id", "source", "text")
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the 4,096-token sequences and a checksum of its token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    chunks = pack_production_documents(_read_texts(spark, data_dir))
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and whether it is kept, using its source as the host."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    reason_cols = (
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_rate",
        "host_blocked",
    )
    evaluated = evaluate_host_rules(read_documents(spark, data_dir))
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", *reason_cols)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best-matching rule and verdict. Unmatched pages are allowed."""
    pages = spark.read.parquet(get_table_path(data_dir, "pages")).select(
        "page_id", "url"
    )
    return apply_url_rules(
        pages, spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    ).drop("url")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document using known patterns and entropy."""
    return _build_span_report(
        secrets.scan_secrets(_read_texts(spark, data_dir)), secrets.DETECTORS
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component, using Jaccard similarity >= 0.85 on 4-word shingles."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=4, threshold=0.85
    ).drop("keep_key")


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker fitted on the training labels."""
    docs = _read_texts(spark, data_dir)
    scored = train_quality_ranker(docs, read_training_labels(spark, data_dir)).scored(
        docs
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the row to keep. The SHA-256 is for reporting only."""
    docs = _read_texts(spark, data_dir).withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    return find_exact_duplicates(docs, carry=["text_sha256"])


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using regexes and a tagger trained at query time on synthetic examples."""
    docs = _read_texts(spark, data_dir)
    return _build_span_report(
        pii.find_pii(docs, pii.train_pii_tagger(generate_synthetic_examples(docs))),
        pii.DETECTORS,
    )
