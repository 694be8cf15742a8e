"""Pure-Python reference implementations for verifying the Spark text functions. Written for clarity, not speed."""

from collections import Counter

import regex

from talkgauge.functions.text import ABBREVIATIONS

WORD_TOKEN = regex.compile(r"[\p{L}\p{N}]+(?:['’.,-][\p{L}\p{N}]+)*")
ANY_TOKEN = regex.compile(WORD_TOKEN.pattern + r"|[^\p{L}\p{N} ]")


def chunks(text: str | None, size: int = 15) -> list[str]:
    words = (text or "").split()
    return [" ".join(words[start:][:size]) for start in range(0, len(words), size)]


def terms(text: str | None) -> list[str]:
    return [token.lower() for token in WORD_TOKEN.findall(text or "")]


def extract_content_terms(text: str) -> list[str]:
    return [term.lower() for term in regex.findall(r"\p{L}{4,}", text)]


def sentences(text: str | None) -> list[str]:
    sentence_words = [[]]
    for word in (text or "").split():
        sentence_words[-1].append(word)
        if word[-1] in "!?" or (word[-1] == "." and word[:-1] not in ABBREVIATIONS):
            sentence_words.append([])
    return [" ".join(words) for words in sentence_words if words]


def summary(text: str | None, max_chars: int) -> str | None:
    if text is None:
        return None
    term_counts = Counter(extract_content_terms(text))

    def score_sentence(sentence: str) -> int:
        sentence_terms = extract_content_terms(sentence)
        return (
            1000
            * sum(term_counts[term] for term in sentence_terms)
            // max(len(sentence_terms), 1)
        )

    unique_sentences = list(dict.fromkeys(sentences(text)))
    selected = []
    for sentence in sorted(
        unique_sentences, key=lambda sentence: -score_sentence(sentence)
    ):
        if (
            len(" ".join(candidate[:max_chars] for candidate in [*selected, sentence]))
            > max_chars
        ):
            break
        selected.append(sentence)
    return " ".join(
        sentence[:max_chars] for sentence in unique_sentences if sentence in selected
    )


def mentions(text: str, gazetteer: dict[str, str]) -> list[tuple[str, int, int, str]]:
    spans = []
    for token in WORD_TOKEN.finditer(text):
        is_number = token[0].isascii() and token[0].isdigit()
        entity_type = gazetteer.get(token[0].lower(), "CARDINAL" if is_number else None)
        if (
            spans
            and spans[-1][0] == entity_type
            and text[spans[-1][2] : token.start()].isspace()
        ):
            spans[-1][2] = token.end()
        elif entity_type:
            spans.append([entity_type, token.start(), token.end()])
    return [
        (entity_type, start, end - 1, text[start:end])
        for entity_type, start, end in spans
    ]
