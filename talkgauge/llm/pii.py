"""Detect PII using regexes for fixed formats and a skip-chain tagger for everything else.

Regexes match email addresses, IP addresses, card numbers and international phone numbers. The tagger
adds names and other identifiers, including later mentions without a cue that would defeat redaction,
such as a surname three pages after "Dr ..." or the last digits of a phone number. Its weights are
fitted on a bounded sample and broadcast. Documents are tagged within their partition, with no shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.arrays import bind_once
from talkgauge.llm import batches
from talkgauge.llm.corpus import sample_by_hash, text_or_empty
from talkgauge.llm.skip_chain import (
    Alphabet,
    SkipChainModel,
    fit_skip_chain,
    build_token_graph,
)
from talkgauge.llm.spans import SPANS_SCHEMA, Detector, concat_and_sort_spans
from talkgauge.operators.frames import with_pushdown_barrier

MAX_EXAMPLES = 5000
MAX_EXAMPLE_CHARACTERS = 10_000


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    """Check that the match has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, index_from_right: Column) -> Column:
        value = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    def is_valid(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_value),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(F.length(digits).between(14, 19), checksum % 10 == 0)

    return bind_once(_extract_digits(match), is_valid)


# A match can only start at the beginning of a character run or at the end of the previous match.
# Anchoring there and using possessive quantifiers keeps matching linear on very long runs.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clues="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        "+",
    ),
)
PATTERN_KINDS = tuple(detector.kind for detector in DETECTORS)


def find_pattern_spans(text: Column) -> Column:
    """Return the spans matched by the regex detectors, concatenated in detector order."""
    return F.concat(*(detector.spans(text) for detector in DETECTORS))


def train_pii_tagger(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_characters: int = MAX_EXAMPLE_CHARACTERS,
) -> SkipChainModel:
    """Fit the tagger on ``examples``, each with a ``text`` and its annotated PII ``spans`` of any kind.

    Training uses a hash-based sample of at most ``max_examples`` texts of up to ``max_characters``.
    If you have no annotated data, use ``pii_examples.generate_synthetic_examples``.
    """
    eligible = examples.filter(F.length("text").between(1, max_characters))
    sampled = sample_by_hash(
        eligible.select("text", F.col("spans").cast(SPANS_SCHEMA)), max_examples
    )
    training_table = sampled.withColumn(
        "known", find_pattern_spans(F.col("text"))
    ).toArrow()
    texts, gold_spans, pattern_spans = (
        column.combine_chunks() for column in training_table.columns
    )
    return fit_skip_chain(
        build_token_graph(texts, pattern_spans, PATTERN_KINDS, Alphabet.basic()),
        gold_spans,
    )


def find_pii(docs: DataFrame, tagger: SkipChainModel) -> DataFrame:
    """Add a ``spans`` column with each row's PII, sorted by position; see ``spans.redact_spans``.

    All regex matches are kept, and the tagger only adds spans outside them. Spans with the same start
    follow the order of :data:`DETECTORS`, and a token whose label scores tie is left untagged.

    A null or empty text has no spans, and long texts are not truncated. Rows are tagged independently,
    so null ids and duplicate rows do not affect the result. Other columns pass through.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vars(tagger), tuple(Alphabet.basic()))
    )

    @F.arrow_udf(SPANS_SCHEMA)
    def predict_spans(texts: pa.Array, pattern_spans: pa.Array) -> pa.Array:
        model = SkipChainModel(**model_broadcast.value[0])
        alphabet = Alphabet(*model_broadcast.value[1])
        graphs = (
            build_token_graph(
                texts[batch_slice], pattern_spans[batch_slice], PATTERN_KINDS, alphabet
            )
            for batch_slice in batches.iter_batch_slices(texts)
        )
        return pa.concat_arrays([model.spans(graph) for graph in graphs])

    annotated = with_pushdown_barrier(
        docs.select(F.struct("*").alias("row"), "text"),
        "known",
        find_pattern_spans(text_or_empty()),
    )
    annotated = annotated.withColumn("added", predict_spans("text", "known"))
    output_row = F.col("row").withField(
        "spans", concat_and_sort_spans(F.col("known"), F.col("added"))
    )
    return annotated.select(output_row.alias("row")).select("row.*")
