"""Tests for token encoding and retrieval-based sequence packing."""

import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from talkgauge.llm import packing
from talkgauge.llm.encoding import Encoder
from talkgauge.llm.packing import (
    Bm25Index,
    assemble_sequences,
    fill_sequences,
    pack_documents,
)
from tests.llm.corpora import (
    documents,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan

END = 2


def get_vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(texts, name: str = "word_bpe_49k.json") -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def get_validated_sequence_lengths(segments, max_length: int) -> list[int]:
    """Assert that each sequence is contiguous and within `max_length`, then return the lengths."""
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    assert max(lengths.values()) <= max_length
    return list(lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = Random(11)
    fragments = [
        *"aAIJsStT.,'!|$1 \n\t\x0b\x1c\x85\u00a0\u2003\u030c\u0307\u0301éÉßñяЯΣ»🙂\0",
        "'re",
        "The ",
        "word",
        "...",
    ]
    encoder = Encoder(Path(get_vocabulary_path(name)).read_text(), remembered_words=500)
    for special_tokens in ([], [], ["<|endoftext|>"], ["<|ENDOFTEXT|>"]):
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(fragments + special_tokens, k=rng.randrange(30)))
                for _ in range(1500)
            ),
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == token_ids(texts, name)


def test_index_scores_match_bm25_formula():
    rng = np.random.default_rng(2)
    docs = [rng.integers(0, 30, n).tolist() for n in rng.integers(1, 40, 25)]
    idf = rng.random(32)
    index = Bm25Index(
        np.concatenate(docs).astype(np.uint32),
        np.array(list(map(len, docs))),
        idf,
        20.0,
    )

    def bm25_score(query, doc):
        return sum(
            idf[t]
            * doc.count(t)
            * 2.2
            / (doc.count(t) + 1.2 * (0.25 + 0.75 * len(doc) / 20))
            for t in set(query)
        )

    for query_index, query in enumerate(docs):
        assert index.scores(query_index) == pytest.approx(
            [bm25_score(query, doc) for doc in docs]
        )


def test_fills_sequence_with_nearest_unused_neighbours_and_carries_over_overflow():
    docs = [[1, 2, 3], [7, 8, 9], [1, 2, 4], [1, 5, 6], [5, 6, 7], [10, 11, 12]]
    index = Bm25Index(
        np.array(docs, np.uint32).ravel(), np.full(6, 3), np.ones(16), 3.0
    )
    assert list(
        fill_sequences(index, np.array([3, 2, 4, 5, 4, 23]), np.arange(6), 10)
    ) == [
        (0, 0, 3, 0, 0),
        (2, 0, 4, 0, 3),
        (3, 0, 3, 0, 7),
        (3, 3, 2, 1, 0),
        (4, 0, 4, 1, 2),
        (1, 0, 2, 1, 6),
        (5, 0, 2, 1, 8),
        (5, 2, 10, 2, 0),
        (5, 12, 10, 3, 0),
        (5, 22, 1, 4, 0),
    ]


def test_duplicate_rows_are_assigned_to_different_sequences():
    docs = np.repeat(np.array([[1, 2], [1, 3], [4, 5]], np.uint32), 2, axis=0)
    index = Bm25Index(docs.ravel(), np.full(6, 2), np.ones(16), 2.0)
    segments = fill_sequences(index, np.full(6, 2), np.arange(6) // 2, 6)
    assert [(segment[0] // 2, segment[3]) for segment in segments] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (0, 1),
        (1, 1),
        (2, 1),
    ]


def test_packing_groups_documents_by_topic_and_is_lossless(spark):
    rng = Random(12)
    topics = [generate_text(topic, 40).split() for topic in range(8)]
    texts = [
        " ".join(rng.choices(topics[i % 8], k=rng.randint(5, 25))) for i in range(800)
    ]
    docs = documents(spark, texts)
    packed_df = pack_documents(
        docs, get_vocabulary_path(), END, sequence_tokens=256, shard_tokens=25_000
    )
    segments = packed_df.collect()

    tokens_by_doc = defaultdict(list)
    topics_by_sequence = defaultdict(set)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert segment.start == len(tokens_by_doc[segment.doc_id])
        tokens_by_doc[segment.doc_id] += unpack_token_ids(segment.ids)
        topics_by_sequence[segment.sequence_id].add(segment.doc_id % 8)
    assert tokens_by_doc == {
        doc_id: [*ids, END] for doc_id, ids in enumerate(token_ids(texts))
    }
    n_shards = len({segment.sequence_id >> 32 for segment in segments})
    lengths = get_validated_sequence_lengths(segments, 256)
    assert n_shards > 2 and sum(length < 256 for length in lengths) <= n_shards
    assert sum(
        len(topic_ids) == 1 for topic_ids in topics_by_sequence.values()
    ) > 0.7 * len(topics_by_sequence)

    assert sorted(
        len(row.ids) // 4 for row in assemble_sequences(packed_df).collect()
    ) == sorted(lengths)
    repacked_df = pack_documents(
        docs.repartition(5), get_vocabulary_path(), END, 256, 25_000
    )
    assert sorted(repacked_df.collect()) == sorted(segments)


def test_large_duplicate_group_is_split_into_bounded_shards(spark):
    duplicates_df = documents(spark, [generate_text(1, 50)] * 2000)
    segments = pack_documents(
        duplicates_df, get_vocabulary_path(), END, 256, 20_000
    ).collect()
    tokens_per_shard = Counter()
    for segment in segments:
        tokens_per_shard[segment.sequence_id >> 32] += segment.length
    assert max(tokens_per_shard.values()) < 25_000


@pytest.mark.parametrize("n_repeats", [2, 200], ids=["ordinary", "crowded"])
def test_counting_and_packing_reuse_token_id_shuffle(spark, n_repeats):
    rows = [
        (None, "no id"),
        (1, None),
        (1, ""),
        (2, generate_text(2, 30)),
        *[(3, generate_text(3, 30))] * n_repeats,
    ]
    docs = spark.createDataFrame(pa.table(list(zip(*rows)), ["doc_id", "text"]))
    packed_df = pack_documents(docs, get_vocabulary_path(), END, 256, 5_000)
    actual = (
        (segment.doc_id, token)
        for segment in packed_df.collect()
        for token in unpack_token_ids(segment.ids)
    )
    encoded = zip(rows, token_ids(text for _, text in rows))
    assert Counter(actual) == Counter(
        (row[0], token) for row, ids in encoded for token in [*ids, END]
    )
    plan = get_physical_plan(packed_df).partition("== Initial Plan ==")[0]
    assert any(
        "ReusedExchange" in line and "ids#" in line for line in plan.splitlines()
    )


def test_idf_is_computed_per_term_for_large_vocabulary(spark):
    vocabulary = packing._Vocabulary(np.ones(12_000, bool))
    docs = [np.arange(0, 12_000, step, dtype=np.uint16) for step in (1, 2, 3)]
    rows = [(shard, np.tile(ids, 2).tobytes()) for shard, ids in enumerate(docs)]
    shards_df = spark.createDataFrame(rows, "shard long, ids binary")
    idf_chunks = sorted(packing._compute_idf(shards_df, vocabulary, 3, 10**7).collect())
    for shard, ids in enumerate(docs):
        ordered_ids = ids[
            np.unique(
                vocabulary.terms(ids, np.array([len(ids)]))[0], return_index=True
            )[1]
        ]
        doc_freq = 1 + (ordered_ids % 2 == 0) + (ordered_ids % 3 == 0)
        idf = np.frombuffer(
            b"".join(chunk.idf for chunk in idf_chunks if chunk.shard == shard)
        )
        np.testing.assert_allclose(idf, np.log1p((3.5 - doc_freq) / (doc_freq + 0.5)))


def test_skewed_bucket_is_split_by_secondary_minhash(spark):
    rows = [(i, i, 0, i % 8, 36, b"") for i in range(800)]
    schema = "doc_id long, ticket long, cell long, subcell long, n_ids long, ids binary"
    assignments = packing._assign_shards(
        spark.createDataFrame(rows, schema), 10_000
    ).collect()
    assert Counter((row.shard, row.doc_id % 8) for row in assignments) == {
        (i, i): 100 for i in range(8)
    }


def test_handles_edge_case_rows(spark):
    segments = pack_documents(
        make_edge_case_documents(spark), get_vocabulary_path(), END
    ).collect()
    get_validated_sequence_lengths(segments, 4096)
    encoded = zip(
        make_edge_case_rows(), token_ids(text for _, text, _ in make_edge_case_rows())
    )
    expected = Counter(
        (row[0], position, token)
        for row, ids in encoded
        for position, token in enumerate([*ids, END])
    )
    actual = (
        (s.doc_id, position, token)
        for s in segments
        for position, token in enumerate(unpack_token_ids(s.ids), s.start)
    )
    assert Counter(actual) == expected


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            make_empty_documents(spark), get_vocabulary_path(), END
        ).collect()
        == []
    )
