"""A small edge-case dataset covering every table. All texts, URLs and malformed payloads are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from talkgauge import schemas
from talkgauge.operators.panels import DASHBOARD_START
from tests.support import create_arrow_table, make_timestamp

INT_MAX = 2**31 - 1

LEXICON = {
    "good": 2,
    "bad": -2,
    "meh": 0,
    "don't": -1,
    "été": 1,
    "οδος": 3,
    "i\u0307yi": 1,
    "great": 3,
}
GAZETTEER = {
    "ada": "PERSON",
    "lovelace": "PERSON",
    "rome": "GPE",
    "2001": "DATE",
    "москва": "GPE",
}

WORDS = (
    "good Bad meh don't ÉTÉ ete ΟΔΟΣ İyi Ada ADA Lovelace Lovelace, Rome Rome. (Rome) Москва 2001 42 "
    "3.14 ٣ Dr. e.g. No. no. stop! why? ... 🙂 𝒜da e\u0301 snake_case great camera price and to "
    "window window. garden zero\u200bwidth"
).split()
WHITESPACE = [" "] * 12 + [
    "  ",
    "\t",
    "\n\n",
    "\r\n",
    "\xa0",
    "\u2028",
    "\x1f",
    "\x85",
    "\u3000",
]
TAGS = [
    "Rome",
    "Rome",
    "Rome",
    "rome",
    "Rome.",
    " Rome",
    "Ada",
    "ADA",
    "Oslo",
    "two",
    "🙂",
    "￥",
    "",
]
TAGS += ["Ünï", "ünï", "x" * 256, "x" * 257, "🙂" * 256, "a", "b", None]
SENTIMENT_LABEL_LISTS = (
    [["positive"]] * 4
    + [["negative"]] * 4
    + [["neutral"], [], None, ["Positive"], ["mixed"]]
)
SENTIMENT_LABEL_LISTS += [
    ["negative", "positive"],
    ["positive", "positive"],
    [None, "negative"],
    [None],
]
TIMESTAMPS = [
    make_timestamp(),
    make_timestamp(),
    make_timestamp(minutes=59),
    make_timestamp(hours=11, minutes=59),
    make_timestamp(hours=12),
    make_timestamp(days=1),
    make_timestamp(days=9),
]
TIMESTAMPS += [DASHBOARD_START, DASHBOARD_START - timedelta(microseconds=1), None]
TIMESTAMPS += [
    datetime(2099, 1, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
]
VIDEO_IDS = [1, 1, 1, 2, 2, 3, 5, 10, -5, 2**40, None]
BOUNDARY_POSITIONS = [
    None,
    -1,
    -2,
    -3,
    65534,
    65535,
    65536,
    65537,
    INT_MAX,
    INT_MAX - 1,
    -INT_MAX - 1,
]
TIMESTAMP_STRINGS = [
    "2024-06-20T11:59:20.123456789Z",
    "2024-06-20T13:59:59+02:00",
    "2024-06-20T11:00:00.5",
]
TIMESTAMP_STRINGS += [
    "2024-06-20",
    "2024-02-30T00:00:00Z",
    "21/06/2024 10:15",
    "",
    "now",
    1718884800,
    None,
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "[]",
    "42",
    "{}",
    "oops",
    '{"id": 1, "message": "cut',
]
MALFORMED_JSON += [
    '{"message": "a"} x',
    "{'message': 'a'}",
    '[{"message": "a"}]',
    '{"Message": "a"}',
]


def _generate_text(rng: Random, n_words: int) -> str:
    return "".join(rng.choice(WHITESPACE) + rng.choice(WORDS) for _ in range(n_words))


def _generate_texts(rng: Random) -> list[str | None]:
    fixed_texts = [
        None,
        "",
        " \t ",
        "\u200b",
        "good",
        "a-" * 3000 + "a",
        "Same again. " * 200,
    ]
    fixed_texts += [
        "x " * 14 + "Ada " * 32,
        "word " * 500 + "end. Short one.",
        'say "hi" \\ \x07',
    ]
    return fixed_texts + [
        _generate_text(rng, n_words) for n_words in (14, 15, 16, 30, 31, 90, 700, 900)
    ]


def _generate_position(rng: Random) -> int | None:
    return rng.choice(BOUNDARY_POSITIONS) if rng.random() < 0.15 else rng.randrange(30)


def _generate_event(rng: Random, n_words: int) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_JSON)
    fields = {
        "@timestamp": rng.choice(TIMESTAMP_STRINGS),
        "id": rng.choice(
            [_generate_position(rng)] * 8 + ["7", 7.5, 7.0, INT_MAX + 1, True, [1]]
        ),
        "message": rng.choice(
            [_generate_text(rng, n_words)] * 10 + ["", " ", None, 42, False]
        ),
        "isFullText": rng.choice([0] * 8 + [1, 1, "0", False, None, 0.5, 2]),
        "meta": {"id": 999, "message": "inner"},
    }
    return json.dumps(
        {name: value for name, value in fields.items() if rng.random() < 0.9}
    )


def _generate_reply(rng: Random) -> str | None:
    content = rng.choice(["A video.", 'Quoted "🙂"\n', "Another video.", "", None, 42])
    choice = {
        "finish_reason": rng.choice(["stop", "length", None]),
        "message": {"content": content},
    }
    usages = [
        {"prompt_tokens": 2**33, "completion_tokens": "5"},
        {"completion_tokens": 9},
        3,
    ]
    body = {
        "model": rng.choice(["writer-a", "writer-b", 7, None]),
        "choices": rng.choice(
            [[choice]] * 4 + [[], [{}, choice], "none", {"0": choice}]
        ),
        "usage": rng.choice(usages),
    }
    return rng.choice([json.dumps(body)] * 40 + MALFORMED_JSON)


def _generate_annotated_chunk(rng: Random, chunk_id: int) -> tuple:
    words = rng.choices(["Ada", "Lovelace", "🙂", "saw", "Rome", "42", ".", "?"], k=8)
    tags = [
        "O",
        "O",
        "B-PERSON",
        "I-PERSON",
        "I-PERSON",
        "B-GPE",
        "I-GPE",
        "B-",
        "PERSON",
        None,
    ]
    tokens, begin_at = [], 0
    for word in words:
        end_at = begin_at + len(word) - 1
        offsets = rng.choice(
            [(begin_at, end_at)] * 20 + [(None, 3), (5, 2), (-1, 2), (0, 999)]
        )
        token = (*offsets, rng.choice([0, 0, 0, 0, 1, None]), rng.choice(tags))
        tokens.append(
            dict(zip(("begin_at", "end_at", "sentence_no", "tag"), token, strict=True))
        )
        begin_at = end_at + 2
    return (
        chunk_id,
        chunk_id // 3,
        " ".join(words),
        rng.choice([tokens] * 8 + [None, [], [None, *tokens]]),
    )


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = Random(seed)
    choice, texts = rng.choice, _generate_texts(rng)
    urls = [
        "https://v.example/watch?v=abcDEF123_-&t=4",
        "https://v.example/abcDEF123_-",
        None,
        "",
    ]
    urls += ["/twelve_chars/elevenchars", "v=short", " v=ABCdef123_-\n", "abcDEF123_-"]
    model_sizes = ["tiny", "tiny", "base", "medium", "Tiny", " small", "", None]
    paths = [
        "a/Talk.mp4",
        "a/b.c/Vol. 2.mp3",
        "a/.hidden",
        "a/..x.y",
        "🙂",
        "a/",
        "x.",
        "X.MP3",
        None,
    ]
    audio = [None, b"", b"ID3"]
    chunk_texts = [None, "", "?!", *(_generate_text(rng, 8) for _ in range(25))]
    summaries = [
        None,
        "",
        "About Rome and ADA.",
        "About Rome and ADA.",
        "b",
        "🙂",
        "￥",
    ]
    summaries += ["s" * length for length in (1499, 1500, 1700, 1701, 5000, 5001)]

    def generate_payload(topic: str) -> bytes | None:
        text = _generate_event(rng, choice([5, 40, 400]) if topic == "summary" else 15)
        return choice(
            [text and text.encode()] * 20 + [b"\xff\xfe", b'{"message": "\xc3"}', b""]
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    topics = rng.choices(["sentiment", "entities", "summary"], [5, 5, 1], k=300)
    records = add_duplicates(
        [
            (
                choice(VIDEO_IDS),
                make_timestamp(hours=choice([0, 12])),
                generate_payload(t),
                t,
            )
            for t in topics
        ]
    )
    valid_payload = b'{"id": 0, "message": "all here"}'
    records += [
        (77, make_timestamp(), valid_payload, topic)
        for topic in ("sentiment", "entities", "summary")
    ]
    services = [
        None,
        "other",
        "Download",
        *"download transcribe intake publish sentiment entities summary".split(),
    ]
    outcomes = [None, "ok", "ok", "OK", "error", "timeout", "?"]
    offset_seconds = [0, 0, 30, 60, 90.000001, 100, 125, 3600, 43199, 43200, 86400 * 40]
    chunks = [
        (choice(VIDEO_IDS), choice(TIMESTAMPS), _generate_position(rng))
        for _ in range(260)
    ]
    consecutive_chunks = [
        (4, make_timestamp(), i, "great camera", ["positive"])
        for i in range(65530, 65545)
    ]
    return {
        "transcripts": [
            (i, make_timestamp(minutes=i), text) for i, text in enumerate(texts)
        ],
        "documents": list(enumerate(texts)),
        "video_requests": [
            (
                i,
                make_timestamp(days=choice([-9, 0, 0, 1])),
                choice(urls),
                choice(model_sizes),
                choice(paths),
                choice(audio),
            )
            for i in range(60)
        ],
        "ingest_events": [
            (
                i,
                choice(VIDEO_IDS),
                make_timestamp(seconds=choice(offset_seconds)),
                _generate_event(rng, 15),
            )
            for i in range(200)
        ],
        "topic_records": [(3 * i, *record) for i, record in enumerate(records)],
        "summary_replies": [
            (
                i,
                choice(VIDEO_IDS),
                make_timestamp(hours=choice([0, 12])),
                choice([200] * 6 + [429, None]),
                _generate_reply(rng),
            )
            for i in range(60)
        ],
        "sentiment_index": add_duplicates(
            [(*c, choice(chunk_texts), choice(SENTIMENT_LABEL_LISTS)) for c in chunks]
            + consecutive_chunks
        ),
        "entity_index": add_duplicates(
            [(*choice(chunks[:150]), "text", choice(TAGS)) for _ in range(400)]
        ),
        "summary_index": add_duplicates(
            [
                (choice([*VIDEO_IDS, 99]), choice(TIMESTAMPS), choice(summaries))
                for _ in range(40)
            ]
        ),
        "annotated_chunks": [_generate_annotated_chunk(rng, i) for i in range(60)],
        "sentiment_lexicon": list(LEXICON.items()),
        "entity_gazetteer": list(GAZETTEER.items()),
        "word_vectors": [
            (term, [rng.uniform(-1, 1) for _ in range(32)])
            for term in [*LEXICON, "ada"]
        ],
        "service_log": [
            (
                i,
                choice([None, *range(70)]),
                make_timestamp(),
                choice(services),
                choice(outcomes),
            )
            for i in range(600)
        ],
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table to `data_dir` as Parquet. Tables with no rows are written as empty tables."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
