"""Topic modelling of transcripts with latent Dirichlet allocation (LDA), fitted by expectation maximisation.

The model is a DataFrame with one row per term, so it scales to any vocabulary size. Transcripts are
hash-partitioned into blocks of bounded size. In each iteration, a block is joined with the model rows
for its terms, infers its document-topic distributions, and returns its expected term-topic counts
(Asuncion et al., 2009). Only one total per topic is collected to the driver.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.extracts import content_terms
from talkgauge.operators.groups import lookup_join, top_k
from talkgauge.sources.workspace import checkpoint, materialize
from talkgauge.workers import register_modules_by_value

OCCURRENCES_PER_BLOCK = 2**18

_MIX_PRIOR, _TERM_PRIOR = 0.05, 0.01
_E_STEP_ITERATIONS = 15


def _filtered_term_counts(
    texts: DataFrame, min_doc_freq: int, max_share: float
) -> DataFrame:
    """Return the ``count`` of each ``term`` per document, excluding very rare and very common terms."""
    terms = texts.select(
        "doc_id", F.explode(content_terms(F.col("text"))).alias("term")
    )
    term_counts = checkpoint(terms.groupBy("doc_id", "term").count())
    max_doc_freq = F.greatest(max_share * F.col("all_texts"), F.lit(min_doc_freq))
    doc_freqs = lookup_join(
        term_counts.groupBy("term").count(),
        texts.agg(F.count("*").alias("all_texts")),
        [],
    )
    vocabulary = doc_freqs.filter(
        F.col("count").between(min_doc_freq, max_doc_freq)
    ).select("term")
    return materialize(lookup_join(term_counts, vocabulary, ["term"]), "term-uses")


def _expected_topic_counts(
    term_counts: pa.Table, model: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Run the E-step on one block, returning document-topic distributions and expected term-topic counts."""
    term_counts = term_counts.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    doc_ids, offsets, doc_idx = np.unique(
        term_counts["doc_id"].to_numpy(), return_index=True, return_inverse=True
    )
    term_idx = pc.index_in(term_counts["term"], value_set=model["term"]).to_numpy()
    likelihood = (
        pc.list_flatten(model["chances"]).to_numpy().reshape(len(model), -1)[term_idx]
    )
    doc_topics = np.ones((len(doc_ids), likelihood.shape[1]))
    for _ in range(_E_STEP_ITERATIONS):
        expected = likelihood * doc_topics[doc_idx]
        expected *= (term_counts["count"].to_numpy() / expected.sum(axis=1))[:, None]
        doc_topics = np.add.reduceat(expected, offsets) + _MIX_PRIOR
    term_topics = np.column_stack(
        [np.bincount(term_idx, weights, len(model)) for weights in expected.T]
    )
    return (
        pa.table(
            {
                "doc_id": doc_ids,
                "amounts": list(doc_topics / doc_topics.sum(axis=1, keepdims=True)),
            }
        ),
        pa.table({"term": model["term"], "amounts": list(term_topics)}),
    )


def _normalize_topic_counts(expected_counts: DataFrame, n_topics: int) -> DataFrame:
    """Run the M-step, normalizing expected counts (``amounts``) into term probabilities (``chances``)."""
    sums = F.array(*(F.sum(F.col("amounts")[i]) for i in range(n_topics)))
    terms = materialize(
        expected_counts.groupBy("term").agg(sums.alias("amounts")), "topic-terms"
    )
    totals, n_terms = terms.agg(sums, F.count("*")).first()
    normalizers = F.lit([(total or 0) + _TERM_PRIOR * n_terms for total in totals])
    return terms.select(
        "term",
        F.zip_with(
            "amounts", normalizers, lambda n, norm: (n + _TERM_PRIOR) / norm
        ).alias("chances"),
    )


def _top_topic_words(model: DataFrame, n_words: int) -> DataFrame:
    term_probs = model.select(
        "term", F.posexplode("chances").alias("topic_no", "chance")
    )
    ranked = top_k(
        term_probs, ["topic_no"], [-F.col("chance"), F.col("term")], n_words, "place"
    )
    words = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return ranked.groupBy("topic_no").agg(words.alias("leading_words"))


def fit_topic_distributions(
    transcripts: DataFrame,
    n_topics: int = 12,
    n_words: int = 10,
    min_doc_freq: int = 3,
    max_share: float = 0.1,
    steps: int = 10,
) -> DataFrame:
    """Fit LDA and return each topic's ``share`` and ``leading_words`` for every video with content terms.

    The vocabulary is every term that occurs in at least ``min_doc_freq`` and at most ``max_share`` of
    the transcripts. Each iteration uses all of these terms and all transcripts, without sampling.
    A video's shares sum to 1, or are null if it has no vocabulary terms.
    """
    register_modules_by_value(__name__)
    texts = transcripts.filter(F.col("text").rlike(r"\p{L}{4}"))
    counts = _filtered_term_counts(texts, min_doc_freq, max_share)
    n_blocks = max(
        ceil(counts.count() / OCCURRENCES_PER_BLOCK),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    counts = counts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)))
    block_terms = materialize(counts.select("block", "term").distinct(), "block-terms")

    def cogroup_with_model(model: DataFrame):
        return counts.groupBy("block").cogroup(
            block_terms.join(model, "term").groupBy("block")
        )

    def infer_doc_topics(block: pa.Table, model: pa.Table) -> pa.Table:
        return _expected_topic_counts(block, model)[0]

    def infer_term_topics(block: pa.Table, model: pa.Table) -> pa.Table:
        return _expected_topic_counts(block, model)[1]

    # Initialize by biasing each transcript towards one topic, chosen by hashing its id.
    seed_topic = F.pmod(F.hash("doc_id"), F.lit(n_topics))
    initial = F.array(
        *(
            F.col("count") * F.when(seed_topic == i, 1.0).otherwise(0.3)
            for i in range(n_topics)
        )
    )
    model = _normalize_topic_counts(counts.withColumn("amounts", initial), n_topics)
    for _ in range(steps):
        model = _normalize_topic_counts(
            cogroup_with_model(model).applyInArrow(
                infer_term_topics, "term STRING, amounts ARRAY<DOUBLE>"
            ),
            n_topics,
        )

    doc_topics = cogroup_with_model(model).applyInArrow(
        infer_doc_topics, "doc_id BIGINT, amounts ARRAY<DOUBLE>"
    )
    shares = F.coalesce("amounts", F.array_repeat(F.lit(None).cast("double"), n_topics))
    topic_shares = texts.select("doc_id").join(doc_topics, "doc_id", "left")
    topic_shares = topic_shares.select(
        "doc_id", F.posexplode(shares).alias("topic_no", "share")
    )
    with_top_words = topic_shares.join(
        F.broadcast(_top_topic_words(model, n_words)), "topic_no", "left"
    )
    return with_top_words.select(*topic_shares.columns, "leading_words")
