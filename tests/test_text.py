"""Tests for text splitting, mentions and extractive summaries, using fixed examples and a pure-Python reference."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from talkgauge.functions import text as T
from talkgauge.functions.extracts import extractive_summary
from talkgauge.functions.mentions import full_tags, tagged_mentions
from talkgauge.models.annotators import entity_annotator
from talkgauge.operators.dictionary import TermDictionary
from talkgauge.operators.enrichment import (
    find_cross_chunk_mentions,
    extract_typed_mentions,
)
from tests import plain
from tests.odd_tables import GAZETTEER, WHITESPACE, WORDS
from tests.support import assert_same_rows, apply_column_function, table

TEXT_STRATEGY = st.lists(
    st.sampled_from(WORDS + WHITESPACE + list("-'.,")), max_size=120
).map("".join)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=30, max_size=30)


def test_whitespace_splitting_matches_python_str_split(spark):
    code_points = [chr(code) for code in range(0x3100)]
    actual = apply_column_function(
        spark, T.words, [f"a{character}b" for character in code_points]
    )
    assert actual == [f"a{character}b".split() for character in code_points]


def test_only_last_chunk_can_be_partial(spark):
    actual = apply_column_function(
        spark, T.chunks, ["w " * count for count in (0, 15, 16, 31)]
    )
    sizes = [[len(chunk.split()) for chunk in chunks] for chunks in actual]
    assert sizes == [[], [15], [15, 1], [15, 15, 1]]


def test_chunks_normalize_whitespace(spark):
    assert apply_column_function(
        spark, T.chunks, [" a\tb\n\nc\xa0d. ", " \n", None]
    ) == [["a b c d."], [], None]


def test_zero_chunk_size_is_rejected(spark):
    with pytest.raises(ValueError):
        T.chunks(F.col("text"), 0)


def test_abbreviations_are_not_sentence_boundaries(spark):
    actual = apply_column_function(
        spark, T.sentences, ["Ask Dr. No. Or DR. Who? (Dr. e.g. eXg. etc! so", ""]
    )
    assert actual == [
        ["Ask Dr. No. Or DR.", "Who?", "(Dr.", "e.g. eXg.", "etc!", "so"],
        [],
    ]


def test_very_long_word_is_single_token(spark):
    word = "a-" * 100_000 + "a"
    assert apply_column_function(spark, T.tokens, [word]) == [[word]]


@given(TEXT_LIST_STRATEGY)
def test_splitting_matches_python_reference(spark, texts):
    def split_text(text):
        columns = (
            T.chunks(text, 4),
            T.chunk_count(text, 4),
            T.terms(text),
            T.sentences(T.normalize_whitespace(text)),
        )
        return F.struct(*columns)

    for text, actual in zip(
        texts, apply_column_function(spark, split_text, texts), strict=True
    ):
        chunks = plain.chunks(text, 4)
        assert list(actual.values()) == [
            chunks,
            len(chunks),
            plain.terms(text),
            plain.sentences(text),
        ]


@given(TEXT_LIST_STRATEGY)
def test_span_offsets_match_span_text(spark, texts):
    normalized_texts = [" ".join(text.split()) for text in texts]
    for span_fn, reference_fn in (T.token_spans, plain.ANY_TOKEN.findall), (
        T.sentence_spans,
        plain.sentences,
    ):
        for text, spans in zip(
            normalized_texts,
            apply_column_function(spark, span_fn, normalized_texts),
            strict=True,
        ):
            assert [span["text"] for span in spans] == reference_fn(text)
            assert [
                text[span["begin_at"] : span["end_at"] + 1] for span in spans
            ] == reference_fn(text)


@given(TEXT_LIST_STRATEGY, st.sampled_from([10, 60, 200]))
def test_summaries_match_python_reference(spark, texts, max_chars):
    actual = apply_column_function(
        spark, lambda text: extractive_summary(text, max_chars), [*texts, None]
    )
    assert actual == [plain.summary(text, max_chars) for text in [*texts, None]]


def test_summary_stops_at_first_sentence_that_does_not_fit(spark):
    text = (
        "Hi. Rivers rivers rivers. Rivers and a very long tail. Rivers rivers rivers."
    )
    assert apply_column_function(
        spark, lambda col: extractive_summary(col, 30), [text]
    ) == ["Rivers rivers rivers."]


def test_summary_considers_end_of_long_transcript(spark):
    text = " ".join(f"Filler {i}." for i in range(20_000)) + " Last" + " word" * 30_000
    assert apply_column_function(spark, extractive_summary, [text]) == [
        plain.summary(text, 1700)
    ]


@given(TEXT_LIST_STRATEGY)
def test_mentions_match_python_reference(spark, texts):
    annotator = entity_annotator(
        TermDictionary.of(spark, GAZETTEER, "entity_type STRING")
    )
    mentions_df = extract_typed_mentions(
        table(spark, "id INT, text STRING", enumerate(texts)), annotator
    )
    expected = [
        (row_id, mention_no, *mention)
        for row_id, text in enumerate(texts)
        for mention_no, mention in enumerate(plain.mentions(text, GAZETTEER))
    ]
    assert_same_rows(mentions_df.drop("text"), expected)


def test_extracts_all_mentions_from_long_text_without_spaces(spark):
    text = "Rome;🙂;" * 50_000
    annotator = entity_annotator(
        TermDictionary.of(spark, GAZETTEER, "entity_type STRING")
    )
    mentions_df = extract_typed_mentions(
        table(spark, "text STRING", [(text,)]), annotator
    )
    assert_same_rows(
        mentions_df.drop("text", "mention_no"), plain.mentions(text, GAZETTEER)
    )


@pytest.mark.parametrize(
    "text, tags, expected",
    [
        (
            "Ada Lovelace saw Rome",
            "B-PERSON I-PERSON O B-GPE",
            ["Ada Lovelace", "Rome"],
        ),
        ("Rome Rome", "B-GPE B-GPE", ["Rome", "Rome"]),
        ("in York", "O I-GPE", ["York"]),
        ("Ada Rome", "B-PERSON I-GPE", ["Ada", "Rome"]),
        ("for $31\t000", "O B-MONEY I-MONEY I-MONEY", ["$31\t000"]),
        ("nothing here", "O PERSON", []),
    ],
)
def test_bio_tags_are_grouped_into_mentions(spark, text, tags, expected):
    actual = apply_column_function(
        spark, lambda col: tagged_mentions(col, F.lit(tags.split()))["text"], [text]
    )
    assert actual == [expected]


def test_iob1_tags_are_converted_to_iob2(spark):
    tags = ["I-GPE", "I-GPE", None, "I-GPE", "I-ORG", "B-ORG", "O"]
    expected = ["B-GPE", "I-GPE", "O", "B-GPE", "B-ORG", "B-ORG", "O"]
    assert apply_column_function(spark, full_tags, [tags], "ARRAY<STRING>") == [
        expected
    ]


def test_finds_full_mention_across_chunk_boundaries(spark):
    annotator = entity_annotator(
        TermDictionary.of(spark, GAZETTEER, "entity_type STRING")
    )
    transcripts = table(
        spark,
        "doc_id BIGINT, text STRING",
        [(1, "so Ada\nAda Ada Lovelace Rome, Rome")],
    )
    expected = [(1, 0, 2, "PERSON", "Ada Ada Ada Lovelace")]
    assert_same_rows(
        find_cross_chunk_mentions(transcripts, annotator, max_words=2), expected
    )
