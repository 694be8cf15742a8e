"""Generate synthetic training examples for the PII tagger when no annotated data is available.

Fake names and identifiers are inserted into corpus passages. Each is introduced once by a cue phrase
or a known pattern and then repeated without one. Hard negatives have the same format but are never
introduced, so only the skip edges can distinguish them from a repeated PII mention.
"""

from random import Random
from string import digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkgauge.llm.corpus import sample_by_hash
from talkgauge.llm.pii import find_pattern_spans
from talkgauge.llm.spans import SPANS_SCHEMA

N_EXAMPLES = 1500
PASSAGE_CHARACTERS = 400

# Cue phrases that precede a name or a personal identifier, in English, French, German and Spanish.
NAME_CUES = (
    "Mr",
    "Mr.",
    "Mrs",
    "Mrs.",
    "Ms",
    "Ms.",
    "Dr",
    "Dr.",
    "Prof.",
    "Dear",
    "my name is",
    "Name:",
    "signed by",
    "Regards,",
    "patient",
    "Monsieur",
    "Madame",
    "Herr",
    "Frau",
    "Señor",
    "Señora",
)
NUMBER_CUES = (
    "phone",
    "Phone:",
    "Tel.",
    "tel:",
    "mobile:",
    "fax:",
    "call me at",
    "SSN",
    "SSN:",
    "social security number",
    "passport number",
    "account number",
    "téléphone",
    "Telefon",
    "teléfono",
)

# A phrase is a list of (text, PII kind) segments. The kind is None for non-PII text.
Phrase = list[tuple[str, str | None]]


def _random_name(random: Random) -> str:
    syllables = (
        random.choice("bcdfghklmnprstvz") + random.choice("aeiou")
        for _ in range(random.randint(2, 4))
    )
    return "".join(syllables).capitalize()


def _random_number(random: Random, template: str) -> str:
    return "".join(random.choice(digits) if char == "#" else char for char in template)


def _generate_person_phrases(random: Random, is_real: bool) -> list[Phrase]:
    first_name = _random_name(random)
    last_name = _random_name(random)
    kind = "name" if is_real else None
    full_name = f"{first_name} {last_name}"
    repeat_mentions = [
        [
            (
                random.choice(
                    (full_name, full_name, last_name, first_name, last_name.upper())
                ),
                kind,
            )
        ]
        for _ in range(random.randint(0, 4))
    ]
    if not is_real:
        return [[(random.choice((full_name, last_name)), None)], *repeat_mentions]
    if random.random() < 0.25:
        email_local_part = [
            (first_name.lower(), kind),
            (random.choice("._"), None),
            (last_name.lower(), kind),
        ]
        return [
            [*email_local_part, (f"@{_random_name(random).lower()}.example", None)],
            *repeat_mentions,
        ]
    cue = (f"{random.choice(NAME_CUES)} ", None)
    if random.random() < 0.4:
        return [
            [cue, (last_name, kind)],
            *([(last_name, kind)] for _ in repeat_mentions),
        ]
    return [[cue, (full_name, kind)], *repeat_mentions]


def _generate_identifier_phrases(random: Random, is_real: bool) -> list[Phrase]:
    kind = "identifier" if is_real else None
    number = _random_number(
        random,
        random.choice(
            ("###-##-####", "###-###-####", "### ### ####", "#########", "####-####")
        ),
    )
    first_mention = (
        [(f"{random.choice(NUMBER_CUES)} ", None), (number, kind)]
        if is_real
        else [(number, None)]
    )
    if is_real and random.random() < 0.3:
        number = _random_number(random, "###-####")
        first_mention = [
            (
                _random_number(
                    random, random.choice(("+# (###) ", "+## ### ", "+#-###-"))
                )
                + number,
                kind,
            )
        ]
    return [
        first_mention,
        *(
            [(random.choice((number, number[-4:])), kind)]
            for _ in range(random.randint(0, 2))
        ),
    ]


def _generate_non_pii_phrases(random: Random, words: list[str]) -> list[Phrase]:
    """Generate negatives: a generic number and, optionally, an email built from a common word and that word capitalised."""
    number = _random_number(
        random,
        random.choice(
            ("#", "##", "#.#", "20##", "20##-##-##", "###.##.###.#", "#" * 16)
        ),
    )
    word = random.choice(
        [word for word in words if word.isascii() and word.isalpha() and word.islower()]
        or ["info"]
    )
    email = f"{word}{_random_number(random, random.choice(('', '.##')))}@{_random_name(random).lower()}.example"
    return [
        [(number, None)],
        *(
            [(text, None)]
            for text in (email, word.capitalize())
            if random.random() < 0.4
        ),
    ]


def _generate_repeated_word_phrases(random: Random, words: list[str]) -> list[Phrase]:
    """Occasionally generate a repeated word, phrase or brand, so the tagger learns that repetition does not imply a name."""
    start = random.randrange(len(words))
    n_repeats = random.randint(4, 14)
    repeated_word = [[(" ".join([words[start].capitalize()] * n_repeats), None)]]
    repeated_phrase = [
        [
            (
                random.choice((" ", "! ", "!! "))
                .join(words[start : start + 3] * n_repeats)
                .upper(),
                None,
            )
        ]
    ]
    repeated_brand = [
        [(" ".join(_random_name(random) for _ in range(random.randint(1, 3))), None)]
    ] * n_repeats
    return (
        random.choice((repeated_word, repeated_phrase, repeated_brand))
        if random.random() < 0.2
        else []
    )


def _build_example(random: Random, passage: str) -> dict:
    words = passage.split(" ")
    synthetic_phrases = _generate_non_pii_phrases(
        random, words
    ) + _generate_repeated_word_phrases(random, words)
    for generate_phrases in (_generate_person_phrases, _generate_identifier_phrases):
        synthetic_phrases += generate_phrases(random, is_real=random.random() < 0.5)
    phrases = [[(word, None)] for word in words]
    for phrase in synthetic_phrases:
        # Append a lowercase word so that the end boundary of an inserted name or number is unambiguous.
        suffix = f"{random.choice(('', '', ',', '.'))} {random.choice(words).lower() or 'and'}"
        phrases.insert(random.randint(0, len(phrases)), [*phrase, (suffix, None)])
    text, spans = "", []
    for phrase in phrases:
        for segment, kind in (*phrase, (" ", None)):
            if kind:
                spans.append(
                    {"kind": kind, "start": len(text), "end": len(text) + len(segment)}
                )
            text += segment
    return {"text": text, "spans": spans}


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = N_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text`` and ``spans`` from corpus passages sampled by hash.

    Passages with regex PII matches are excluded, since that PII would be labelled as negative.
    Passages are reused if the corpus is small; an empty corpus yields examples with only synthetic text.
    """
    sampled_docs = sample_by_hash(docs.select("doc_id", "text"), n_examples, seed)
    max_start = F.greatest(F.length("text") - PASSAGE_CHARACTERS, F.lit(1))
    passage = F.substring(
        "text", 1 + F.pmod(F.hash("doc_id", "text"), max_start), PASSAGE_CHARACTERS
    )
    clean_docs = sampled_docs.filter(
        (passage != "") & (F.size(find_pattern_spans(passage)) == 0)
    )
    passages = sorted(row[0] for row in clean_docs.select(passage).collect()) or [""]
    random = Random(seed)
    examples = pa.Table.from_pylist(
        [_build_example(random, passages[i % len(passages)]) for i in range(n_examples)]
    )
    return docs.sparkSession.createDataFrame(
        examples, f"text string, spans {SPANS_SCHEMA}"
    )
