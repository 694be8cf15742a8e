"""Search and paginate the chunk texts stored in the sentiment table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.arrays import bind_once
from talkgauge.functions.numbers import floor_div
from talkgauge.functions.text import terms
from talkgauge.operators.frames import (
    CHUNK_KEYS,
    filter_valid_chunk_keys,
    with_pushdown_barrier,
)
from talkgauge.operators.groups import greatest_row, lookup_join, top_k

# Standard BM25 parameters: term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75


def _may_contain(text: Column, query_terms: Sequence[str]) -> Column:
    """Build a cheap substring prefilter to avoid tokenising most passages. Greek final sigma is normalised."""
    normalised_text = F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))
    normalised_terms = F.lit([term.replace("ς", "σ") for term in query_terms])
    return bind_once(
        normalised_text,
        lambda bound: F.exists(normalised_terms, lambda term: bound.contains(term)),
    )


def _with_term_counts(df: DataFrame, query_terms: Sequence[str]) -> DataFrame:
    """Add the token count as ``length`` and the frequency of the n-th query term as ``uses_<n>``."""
    length = F.array_size("terms")
    term_counts = {
        f"uses_{i}": length - F.array_size(F.array_remove("terms", t))
        for i, t in enumerate(query_terms)
    }
    tokenised_df = with_pushdown_barrier(df, "terms", terms(F.col("text")))
    return tokenised_df.withColumns({"length": length, **term_counts}).drop("terms")


def search_passages(
    sentiment: DataFrame, words: Sequence[str], k: int = 100
) -> DataFrame:
    """Return the top ``k`` distinct passages matching any of the words, ranked by BM25."""
    query_terms = list(dict.fromkeys(word.lower() for word in words))
    if not query_terms:
        raise ValueError("Give at least one word to search for.")
    passages_df = (
        filter_valid_chunk_keys(sentiment)
        .filter(F.col("text").isNotNull())
        .select(*CHUNK_KEYS, "text")
    )
    length = F.col("length")
    term_freqs = [F.col(f"uses_{i}") for i in range(len(query_terms))]

    def compute_idf(term_freq: Column) -> Column:
        doc_freq = F.count_if(term_freq > 0)
        return F.log(1 + (F.count("*") - doc_freq + 0.5) / (doc_freq + 0.5))

    # Deduplicate on a text hash for the corpus statistics, so full text is shuffled only for hits.
    corpus_df = (
        _with_term_counts(passages_df, query_terms)
        .withColumn("text", F.xxhash64("text"))
        .distinct()
    )
    corpus_stats_df = corpus_df.agg(
        F.avg(length).alias("mean_length"),
        F.array(*map(compute_idf, term_freqs)).alias("rarity"),
    )
    candidates_df = passages_df.filter(_may_contain(F.col("text"), query_terms))
    hits_df = (
        _with_term_counts(candidates_df, query_terms)
        .filter(sum(term_freqs) > 0)
        .distinct()
    )
    length_norm = _K1 * (1 - _B + _B * length / F.col("mean_length"))
    score = sum(
        F.col("rarity")[i] * tf / (tf + length_norm) for i, tf in enumerate(term_freqs)
    )
    scored_df = lookup_join(hits_df, corpus_stats_df, []).select(
        *passages_df.columns, score.alias("score")
    )
    sort_keys = [-F.round("score", 9), *map(F.col, passages_df.columns)]
    return top_k(scored_df, [], sort_keys, k, "hit_rank").select(
        "hit_rank", *scored_df.columns
    )


def paginate_transcripts(
    sentiment: DataFrame, chunks_per_page: int = 1000
) -> DataFrame:
    """Concatenate each video's latest chunk texts into pages, so very long transcripts stay readable."""
    chunks_df = filter_valid_chunk_keys(sentiment).filter(
        (F.col("chunk_no") >= 0) & F.col("text").isNotNull()
    )
    page_no = floor_div(F.col("chunk_no"), chunks_per_page).cast("int").alias("page_no")
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk_no", "text")))
    return (
        greatest_row(chunks_df, CHUNK_KEYS, ["ts", "text"])
        .groupBy("doc_id", page_no)
        .agg(
            F.min("chunk_no").alias("first_chunk"),
            F.max("chunk_no").alias("last_chunk"),
            F.count("*").alias("n_chunks"),
            F.array_join(sorted_chunks["text"], " ").alias("text"),
        )
    )
