"""Begin/inside/outside (BIO) tagging and entity mention extraction.

Tags may use a short form, in which null means ``O`` and an entity may start with ``I-``.
A *run* is the span of consecutive tokens that belong to one entity.
A *mention* is ``STRUCT<entity_type, begin_at, end_at, text>``, where ``text`` is the surface form
in the source text.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from talkgauge.functions import text as T
from talkgauge.functions.arrays import slice_inclusive, bind_once, indices_where

OUTSIDE_TAG = "O"

# The eighteen entity types of the OntoNotes annotation scheme.
ENTITY_TYPES = tuple(
    "CARDINAL DATE EVENT FAC GPE LANGUAGE LAW LOC MONEY NORP ORDINAL ORG PERCENT PERSON PRODUCT "
    "QUANTITY TIME WORK_OF_ART".split()
)
BIO_TAGS = (
    OUTSIDE_TAG,
    *(f"{prefix}-{name}" for name in ENTITY_TYPES for prefix in "BI"),
)


def inside_tag(entity_type: Column) -> Column:
    """Return the ``I-`` tag for an entity type, or null for a null type. Adjacent equal tags form one run."""
    return F.concat(F.lit("I-"), entity_type)


def tag_type(tag: Column) -> Column:
    """Return the entity type of a ``B-`` or ``I-`` tag, or null for any other tag."""
    return F.when(tag.startswith("I-") | tag.startswith("B-"), F.substr(tag, F.lit(3)))


def _continues_entity(tags: Column, index: Column) -> Column:
    return F.get(tags, index) == inside_tag(tag_type(F.get(tags, index - 1)))


def full_tags(tags: Column) -> Column:
    """Expand short-form tags to full BIO: ``B-`` at the start of each run, ``I-`` within it and ``O`` elsewhere."""

    def expand_tag(bound_tags: Column, tag: Column, index: Column) -> Column:
        begin_tag = F.coalesce(F.concat(F.lit("B-"), tag_type(tag)), F.lit(OUTSIDE_TAG))
        return (
            F.when(tag.isNull(), OUTSIDE_TAG)
            .when(_continues_entity(bound_tags, index), tag)
            .otherwise(begin_tag)
        )

    return bind_once(
        tags,
        lambda bound_tags: F.transform(
            bound_tags, lambda tag, i: expand_tag(bound_tags, tag, i)
        ),
    )


def bio_tags_to_spans(
    tags: Column, may_extend: Callable[[Column], Column] | None = None
) -> Column:
    """Decode an array of tags into runs, as ``STRUCT<entity_type, first, last>`` of token indices.

    An ``I-`` tag extends the previous token's run if the entity types match and
    ``may_extend(index)`` allows it. Any other ``I-`` tag and every ``B-`` tag starts a new run.
    """

    def find_runs(bound_tags: Column) -> Column:
        def extends_run(index: Column) -> Column:
            is_continuation = _continues_entity(bound_tags, index)
            return (
                is_continuation & may_extend(index) if may_extend else is_continuation
            ).eqNullSafe(True)

        def build_run(first: Column, last: Column) -> Column:
            entity_type = tag_type(bound_tags[first]).alias("entity_type")
            return F.struct(entity_type, first.alias("first"), last.alias("last"))

        def pair_boundaries(entity_indices: Column) -> Column:
            starts = F.filter(entity_indices, lambda index: ~extends_run(index))
            return F.zip_with(
                starts,
                F.filter(entity_indices, lambda index: ~extends_run(index + 1)),
                build_run,
            )

        tagged_indices = indices_where(
            bound_tags, lambda index: bound_tags[index] != OUTSIDE_TAG
        )
        return bind_once(
            F.filter(
                tagged_indices, lambda index: tag_type(bound_tags[index]).isNotNull()
            ),
            pair_boundaries,
        )

    return bind_once(tags, find_runs)


def _build_mention(
    run: Column, begin_at: Column, end_at: Column, surface_form: Column
) -> Column:
    span_fields = (
        begin_at.alias("begin_at"),
        end_at.alias("end_at"),
        surface_form.alias("text"),
    )
    return F.struct(run["entity_type"].alias("entity_type"), *span_fields)


def token_span_text(padded_tokens: Column, run: Column) -> Column:
    """Return the source text of a run of tokens, preserving internal whitespace."""
    return T.strip_leading_whitespace(
        F.array_join(slice_inclusive(padded_tokens, run["first"], run["last"]), "")
    )


def mention_surface_forms(text: Column, tokens: Column, tags: Column) -> Column:
    """Return the surface form of each mention. The text is rescanned only if a mention has multiple tokens."""

    def extract_surface_forms(runs: Column) -> Column:
        def extract_from_text(padded_tokens: Column) -> Column:
            return F.transform(runs, lambda run: token_span_text(padded_tokens, run))

        first_tokens = F.transform(runs, lambda run: tokens[run["first"]])
        span_texts = bind_once(
            T.tokens_with_leading_whitespace(text), extract_from_text
        )
        return F.when(runs["first"] == runs["last"], first_tokens).otherwise(span_texts)

    return bind_once(bio_tags_to_spans(tags), extract_surface_forms)


def tagged_mentions(text: Column, tags: Column) -> Column:
    """Extract the mentions from a text, given one tag for each of its :func:`~text.tokens`."""

    def build_mentions(runs: Column, padded_tokens: Column) -> Column:
        def to_mention(run: Column, end_at: Column) -> Column:
            return bind_once(
                token_span_text(padded_tokens, run),
                lambda surface: _build_mention(
                    run, end_at - F.length(surface) + 1, end_at, surface
                ),
            )

        return F.zip_with(runs, T.end_offsets(padded_tokens, runs["last"]), to_mention)

    def locate_mentions(runs: Column) -> Column:
        # Computing offsets requires a second scan of the text, so skip it when there are no mentions.
        padded_tokens = F.when(
            F.array_size(runs) > 0, T.tokens_with_leading_whitespace(text)
        )
        return bind_once(
            padded_tokens, lambda bound_tokens: build_mentions(runs, bound_tokens)
        )

    return bind_once(bio_tags_to_spans(tags), locate_mentions)


def has_valid_offsets(token: Column, text_length: Column) -> Column:
    """Return whether an annotated token's offsets are non-null, ordered and within the bounds of the text."""
    begin_at = token["begin_at"]
    end_at = token["end_at"]
    return F.coalesce(
        (begin_at >= 0) & (begin_at <= end_at) & (end_at < text_length), F.lit(False)
    )


def annotated_mentions(text: Column, tokens: Column) -> Column:
    """Extract mentions from tokens annotated as ``ARRAY<STRUCT<begin_at, end_at, sentence_no, tag>>``.

    Mentions never cross a sentence boundary, and tokens with invalid offsets are excluded from
    all mentions.
    """

    def mask_invalid_tags(text_length: Column) -> Column:
        return F.transform(
            tokens,
            lambda token: F.when(has_valid_offsets(token, text_length), token["tag"]),
        )

    def is_same_sentence(index: Column) -> Column:
        current = F.get(tokens, index)
        previous = F.get(tokens, index - 1)
        return current["sentence_no"].eqNullSafe(previous["sentence_no"])

    def to_mention(run: Column) -> Column:
        begin_at = tokens[run["first"]]["begin_at"]
        end_at = tokens[run["last"]]["end_at"]
        return _build_mention(
            run, begin_at, end_at, T.substring_by_offsets(text, begin_at, end_at)
        )

    return F.transform(
        bio_tags_to_spans(
            bind_once(F.length(text), mask_invalid_tags), is_same_sentence
        ),
        to_mention,
    )
