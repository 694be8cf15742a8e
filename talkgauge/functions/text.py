"""Split text into words, chunks, sentences and tokens.

A *span* is ``STRUCT<begin_at, end_at, text>``. Offsets are 0-based, inclusive and in code points.
Repeated regex groups use possessive quantifiers, which the JVM matches without recursion, to
avoid a stack overflow on very long words.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from talkgauge.functions.arrays import bind_once, indices, indices_where

CHUNK_WORDS = 15

# Unicode whitespace and the four ASCII separator control characters, for use inside a character class.
WHITE_SPACE = r" \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
WORD = rf"[^{WHITE_SPACE}]+"
WORD_TOKEN = r"[\p{L}\p{N}]+(?:['’.,-][\p{L}\p{N}]+)*+"
ANY_TOKEN = rf"{WORD_TOKEN}|[^{WHITE_SPACE}]"
DIGITS = "[0-9]+"

# Abbreviations whose trailing period does not end a sentence. Matching is case-sensitive.
ABBREVIATIONS = tuple(
    "Bros No al vs etc Fig Dr Prof PhD MD Co Corp Inc bros VS Vs ETC fig dr prof PHD phd md co "
    "corp inc Jan Feb Mar Apr Jul Aug Sep Sept Oct Nov Dec St st e.g f.e i.e AM PM am pm".split()
)

_MAX_PREFIX_SCAN_OFFSETS = 8
_IRREGULAR_WHITESPACE = rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))"
_ABBREVIATION = "|".join(re.escape(abbreviation) for abbreviation in ABBREVIATIONS)
_SENTENCE_BREAK = rf" (?<=[.!?] )(?<!(?<![^ ])(?:{_ABBREVIATION})\. )"


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def is_full_match(token: Column, pattern: str) -> Column:
    """Return whether the entire token matches. For ``DIGITS``, a comparison skips the regex for most tokens."""
    full_match = token.rlike(rf"\A(?:{pattern})\z")
    return (token < ":") & full_match if pattern == DIGITS else full_match


def find_lowercase_matches(text: Column, pattern: str) -> Column:
    """Return all matches, lowercased, of a pattern made of letter and number classes.

    Lowercasing the text once is cheaper than lowercasing each match. The results differ only for
    dotted capital I, which gains a combining mark, and for sigma, whose form depends on context.
    """
    return F.when(
        text.contains("İ") | text.contains("Σ"),
        F.transform(find_matches(text, pattern), lambda match: F.lower(match)),
    ).otherwise(find_matches(F.lower(text), pattern))


def has_words(text: Column) -> Column:
    """Return whether the text contains a word. False for null, empty and blank text."""
    return F.coalesce(text.rlike(WORD), F.lit(False))


def words(text: Column) -> Column:
    """Split the text on whitespace into non-empty words. Punctuation stays attached."""
    return find_matches(text, WORD)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, _IRREGULAR_WHITESPACE, " "))


def chunks(text: Column, max_words: int = CHUNK_WORDS) -> Column:
    """Split the text into single-spaced chunks of ``max_words`` words. The last chunk may be shorter."""
    if max_words < 1:
        raise ValueError("A chunk holds at least one word.")
    return find_matches(
        normalize_whitespace(text), rf"[^ ]+(?: [^ ]+){{0,{max_words - 1}}}+"
    )


def chunk_count(text: Column, max_words: int = CHUNK_WORDS) -> Column:
    """Count the chunks in the text without building the normalized chunks."""
    chunk_pattern = rf"{WORD}(?:[{WHITE_SPACE}]++{WORD}){{0,{max_words - 1}}}+"
    return F.array_size(find_matches(text, chunk_pattern)).cast("long")


def count_spaces(text: Column) -> Column:
    """Count the ASCII spaces. For single-spaced text, this is the word count minus one."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _all_end_offsets(segments: Column) -> Column:
    segment_id_per_char = F.flatten(
        F.transform(segments, lambda segment, i: F.array_repeat(i, F.length(segment)))
    )
    return bind_once(
        segment_id_per_char,
        lambda ids: indices_where(ids, lambda i: ~ids[i].eqNullSafe(F.get(ids, i + 1))),
    )


def end_offsets(segments: Column, target_indices: Column) -> Column:
    """Return the end offsets of the non-empty segments at ``target_indices`` in the concatenated text.

    Measuring each prefix is fastest for a few offsets. For many, a single pass keeps the cost linear.
    """
    by_prefix = F.transform(
        target_indices,
        lambda i: F.length(F.array_join(F.slice(segments, 1, i + 1), "")) - 1,
    )
    single_pass = bind_once(
        _all_end_offsets(segments),
        lambda ends: F.transform(target_indices, lambda i: ends[i]),
    )
    return F.when(
        F.array_size(target_indices) <= _MAX_PREFIX_SCAN_OFFSETS, by_prefix
    ).otherwise(single_pass)


def span(segment: Column, end_at: Column) -> Column:
    """Build the span for a text segment that ends at offset ``end_at``."""
    return F.struct(
        (end_at - F.length(segment) + 1).alias("begin_at"),
        end_at.alias("end_at"),
        segment.alias("text"),
    )


def document_span(text: Column) -> Column:
    """Return the whole text as one span, without normalization."""
    return span(text, F.length(text) - 1)


def sentences(spaced_text: Column) -> Column:
    """Split single-spaced text into sentences.

    A sentence ends at the last word and at each word ending in ``.``, ``!`` or ``?``, unless that
    word is a known abbreviation.
    """
    return F.array_remove(F.split(spaced_text, _SENTENCE_BREAK), "")


def sentence_spans(spaced_text: Column) -> Column:
    """Split single-spaced text into sentence spans."""

    def to_spans(padded_sentences: Column) -> Column:
        space_offsets = end_offsets(padded_sentences, indices(padded_sentences))
        return F.zip_with(
            padded_sentences,
            space_offsets,
            lambda sentence, offset: span(F.rtrim(sentence), offset - 1),
        )

    return bind_once(
        F.transform(
            sentences(spaced_text), lambda sentence: F.concat(sentence, F.lit(" "))
        ),
        to_spans,
    )


def tokens(text: Column) -> Column:
    """Split the text into word tokens, plus one token for each remaining non-whitespace code point."""
    return find_matches(text, ANY_TOKEN)


def terms(text: Column) -> Column:
    """Return the lowercased word tokens, including duplicates. These are the keys for dictionary lookups."""
    return find_lowercase_matches(text, WORD_TOKEN)


def tokens_with_leading_whitespace(text: Column) -> Column:
    """Return each token with its leading whitespace, so that concatenating them preserves the offsets."""
    return find_matches(text, rf"\G[{WHITE_SPACE}]*+(?:{ANY_TOKEN})")


def strip_leading_whitespace(text: Column) -> Column:
    """Remove leading whitespace from the text."""
    return F.regexp_replace(text, rf"\A[{WHITE_SPACE}]+", "")


def token_spans(spaced_text: Column) -> Column:
    """Split text into token spans. The text must contain no whitespace other than ASCII spaces."""

    def to_spans(padded_tokens: Column) -> Column:
        ends = _all_end_offsets(padded_tokens)
        return F.zip_with(
            padded_tokens, ends, lambda token, end_at: span(F.ltrim(token), end_at)
        )

    return bind_once(tokens_with_leading_whitespace(spaced_text), to_spans)


def substring_by_offsets(text: Column, begin_at: Column, end_at: Column) -> Column:
    """Return the substring between two inclusive offsets."""
    return F.substring(text, begin_at + 1, end_at - begin_at + 1)
