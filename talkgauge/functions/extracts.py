"""Extractive summarization, based on Luhn, "The Automatic Creation of Literature Abstracts" (1958).

Each transcript is a single row and is summarized using only its own term frequencies, so no
shuffle or streaming state is needed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from talkgauge.functions import text as T
from talkgauge.functions.arrays import bind_once, map_groups

MIN_SUMMARY_CHARS = 1500
MAX_SUMMARY_CHARS = 1700


def content_terms(sentence: Column) -> Column:
    """Extract lowercased runs of four or more letters, as a language-neutral way to skip stop words."""
    return T.find_lowercase_matches(sentence, r"\p{L}{4,}")


def _pack_int_pair(high: Column, low: Column) -> Column:
    """Pack two integers into a long that sorts like the pair. Spark sorts numbers far faster than structs."""
    return F.shiftleft(high.cast("long"), 32) + low


def _unpack_high(packed: Column) -> Column:
    return F.shiftright(packed, 32)


def _unpack_low(packed: Column) -> Column:
    return packed.bitwiseAND(2**32 - 1)


def sentence_scores(sentences: Column) -> Column:
    """Score each sentence as 1000 times the mean frequency of its terms across all sentences, as an integer."""

    def build_postings(sentence: Column, index: Column) -> Column:
        return F.transform(
            content_terms(sentence), lambda term: F.concat_ws(" ", term, index)
        )

    def attach_frequency(term_postings: Column) -> Column:
        frequency = F.array_size(term_postings)
        return F.transform(
            term_postings,
            lambda posting: _pack_int_pair(
                F.substring_index(posting, " ", -1), frequency
            ),
        )

    def score_sentence(packed_frequencies: Column) -> Column:
        total = F.aggregate(
            packed_frequencies,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _unpack_low(x),
        )
        n_terms = F.greatest(F.array_size(packed_frequencies) - 1, F.lit(1))
        return F.call_function("div", total * 1000, n_terms)

    postings = F.flatten(F.transform(sentences, build_postings))
    frequencies = map_groups(
        postings, lambda posting: F.substring_index(posting, " ", 1), attach_frequency
    )
    # Add a zero entry per sentence so that scores stay aligned when a sentence has no terms.
    zeros = F.transform(sentences, lambda _, index: _pack_int_pair(index, F.lit(0)))
    return map_groups(
        F.concat(zeros, F.flatten(frequencies)), _unpack_high, score_sentence
    )


def _select_top_sentences(sentences: Column, max_chars: int) -> Column:
    """Rank distinct sentences by score and return the longest prefix that fits in ``max_chars``."""
    sort_keys = F.transform(
        sentence_scores(sentences),
        lambda score, index: F.struct(-score, index.alias("no")),
    )
    ranking = F.array_distinct(
        F.transform(F.sort_array(sort_keys), lambda sort_key: sentences[sort_key["no"]])
    )

    def build_state(n_chars: Column, n_selected: Column) -> Column:
        return F.struct(n_chars.alias("chars"), n_selected.alias("fitting"))

    def add_sentence(acc: Column, sentence: Column) -> Column:
        n_chars = acc["chars"] + 1 + F.least(F.length(sentence), F.lit(max_chars))
        return build_state(n_chars, acc["fitting"] + (n_chars <= max_chars).cast("int"))

    def take_within_limit(ranked: Column) -> Column:
        return F.slice(
            ranked,
            1,
            F.aggregate(ranked, build_state(F.lit(-1), F.lit(0)), add_sentence)[
                "fitting"
            ],
        )

    return bind_once(ranking, take_within_limit)


def summary_sentences(text: Column, max_chars: int = MAX_SUMMARY_CHARS) -> Column:
    """Return the summary sentences in their original order, or null for null text."""

    def select_sentences(sentences: Column) -> Column:
        all_fit = F.length(F.array_join(sentences, " ")) <= max_chars
        return F.when(all_fit, F.array_distinct(sentences)).otherwise(
            F.array_intersect(sentences, _select_top_sentences(sentences, max_chars))
        )

    selected = bind_once(T.sentences(T.normalize_whitespace(text)), select_sentences)
    return F.transform(selected, lambda sentence: F.substring(sentence, 1, max_chars))


def extractive_summary(text: Column, max_chars: int = MAX_SUMMARY_CHARS) -> Column:
    """Return a summary of at most ``max_chars`` code points: null for null text and '' for blank text."""
    return F.array_join(summary_sentences(text, max_chars), " ")
