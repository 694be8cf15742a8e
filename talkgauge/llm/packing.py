"""Pack lexically similar documents into training sequences (Staniszewski et al., 2023).

Each sequence starts with a seed document. Its words are used to query a BM25 inverted index, and the
top-ranked unused documents fill the sequence. The document that overflows is split, and its remainder
seeds the next sequence, so only the last sequence of a shard needs padding.

The index is sharded. A MinHash of its words assigns each document to a bucket (``cell``), which tends
to co-locate similar documents, and a second MinHash splits large buckets into sub-buckets (``part``).
The sub-buckets are ordered and divided into shards of equal weight. Each shard is indexed and packed
by one task, using corpus-wide document frequencies and mean document length. Retrieval is limited to
the seed's own shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkgauge.llm import batches
from talkgauge.llm.corpus import checkpoint_and_free_shuffle, with_salt
from talkgauge.llm.encoding import Encoder

SEQUENCE_TOKENS = 4096
SHARD_TOKENS = 2**20

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
# Collected and broadcast tables have at most one row per cell plus _PARTS_PER_SHARD rows per shard.
_N_CELLS, _PARTS_PER_SHARD = 2**14, 16
# Document frequencies are aggregated by term hash range, with one range per this many corpus words.
_TERMS_PER_RANGE = 2**21
_DOC_OVERHEAD = 64
_LONG_LIST_SHARE = 0.1
_LOW_BITS_MASK = 2**31 - 1
_ENCODE_BATCH_BYTES = 2**24


@dataclass(frozen=True)
class _Vocabulary:
    """The storage dtype of token ids between stages, and a mask of the tokens that end a word."""

    ends_word: np.ndarray

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.ends_word) - 1)

    def terms(
        self, ids: np.ndarray, n_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 31-bit hash of each word's tokens, and the word count of each document."""
        hashes = batches.hash_integers(np.arange(len(self.ends_word))).astype(np.uint32)
        tokens = (hashes << 1 | self.ends_word)[ids]
        word_ends = np.flatnonzero((tokens & 1).astype(bool))
        prefix_sums = np.cumsum(tokens, dtype=np.uint32, out=tokens)[word_ends]
        return np.diff(
            prefix_sums, prepend=np.uint32(0)
        ) >> 1, batches.count_per_segment(word_ends, n_ids)


class Bm25Index:
    """An inverted index over the documents of one shard. ``idf`` holds one value per term.

    Each term has a posting list of documents and precomputed impact scores. The few long posting
    lists are stored as dense rows instead, which are much cheaper to sum.
    """

    def __init__(
        self, terms: np.ndarray, n_terms: np.ndarray, idf: np.ndarray, mean_terms: float
    ):
        postings, term_freq = batches.value_counts(
            terms.astype(np.int64) << 31 | batches.segment_ids(n_terms)
        )
        posting_terms = postings >> 31
        self._docs = postings & _LOW_BITS_MASK
        self._starts = np.flatnonzero(np.diff(posting_terms, prepend=-1))
        lengths = np.diff(self._starts, append=len(posting_terms))
        list_ids = batches.segment_ids(lengths)
        length_norm = _K1 * (1 - _B + _B * n_terms / mean_terms)
        saturation = term_freq * (_K1 + 1) / (term_freq + length_norm[self._docs])
        self._impacts = idf[posting_terms[self._starts]][list_ids] * saturation

        self._lists_by_doc = np.sort(self._docs << 31 | list_ids) & _LOW_BITS_MASK
        self._doc_starts = batches.counts_to_offsets(
            np.bincount(self._docs, minlength=len(n_terms))
        )
        is_long = lengths >= _LONG_LIST_SHARE * len(n_terms)
        self._short_lengths = lengths * ~is_long
        self._row_of = np.cumsum(is_long) - 1
        self._rows = np.zeros((is_long.sum(), len(n_terms)), np.float32)
        dense_idx = np.flatnonzero(is_long[list_ids])
        self._rows[self._row_of[list_ids[dense_idx]], self._docs[dense_idx]] = (
            self._impacts[dense_idx]
        )

    def scores(self, seed: int) -> np.ndarray:
        """Return every document's BM25 score, using the distinct words of document ``seed`` as the query."""
        list_ids = self._lists_by_doc[
            self._doc_starts[seed] : self._doc_starts[seed + 1]
        ]
        lengths = self._short_lengths[list_ids]
        dense_scores = self._rows[self._row_of[list_ids[lengths == 0]]].sum(axis=0)
        postings = batches.concat_ranges(self._starts[list_ids], lengths)
        return dense_scores + np.bincount(
            self._docs[postings], self._impacts[postings], len(dense_scores)
        )


def _iter_seed_and_neighbours(
    index: Bm25Index, seed: int, remaining: np.ndarray, row_hashes: np.ndarray
) -> Iterator[int]:
    """Yield the seed, then the documents with ``remaining`` tokens in descending score order.

    The index is queried lazily, only once a neighbour is requested. Duplicate rows come last,
    because packing a text next to its own copy provides no training signal.
    """
    yield seed
    candidates = np.flatnonzero(remaining)
    is_duplicate = (row_hashes[candidates] == row_hashes[seed]) | (
        np.diff(row_hashes[candidates], prepend=row_hashes[seed]) == 0
    )
    scores = np.where(is_duplicate, -1, index.scores(seed)[candidates])
    for _ in candidates:
        best = scores.argmax()
        scores[best] = -np.inf
        yield candidates[best]


def fill_sequences(
    index: Bm25Index, lengths: np.ndarray, row_hashes: np.ndarray, sequence_tokens: int
) -> Iterator[tuple[int, ...]]:
    """Yield a shard's chunks in sequence order, as (document, start, length, sequence, offset).

    Documents must be sorted by ``row_hashes``, which are equal only for duplicate rows.
    """
    remaining, sequence = lengths.copy(), 0
    for first_unused in range(len(lengths)):
        seed = first_unused
        while remaining[seed]:
            offset = 0
            for doc in _iter_seed_and_neighbours(index, seed, remaining, row_hashes):
                length = min(remaining[doc], sequence_tokens - offset)
                yield doc, lengths[doc] - remaining[doc], length, sequence, offset
                remaining[doc] -= length
                seed, offset = doc, offset + length
                if offset == sequence_tokens:
                    break
            sequence += 1


def _encode_documents(
    docs: DataFrame, tokenizer_json: str, vocabulary: _Vocabulary, end_id: int
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ticket`` (row hash), ``cell``, ``subcell``, ``n_terms``, ``n_ids``, ``ids``."""
    # A broadcast value lives as long as its worker uses it, so the encoder cached in it is reused across tasks.
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in encoder_broadcast.value:
            encoder_broadcast.value["encoder"] = Encoder(
                encoder_broadcast.value["definition"]
            )
        for batch in record_batches:
            for batch_slice in batches.iter_batch_slices(
                batch["text"], _ENCODE_BATCH_BYTES
            ):
                ids, n_ids = encoder_broadcast.value["encoder"].encode(
                    batch["text"][batch_slice]
                )
                ids = np.insert(
                    ids.astype(vocabulary.id_type), np.cumsum(n_ids), end_id
                )
                n_ids = n_ids + 1
                terms, n_terms = vocabulary.terms(ids, n_ids)
                doc_starts = batches.counts_to_offsets(n_terms)[:-1]
                min_hash = np.minimum.reduceat(terms, doc_starts)
                second_min_hash = np.minimum.reduceat(
                    batches.hash_integers(terms), doc_starts
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][batch_slice],
                        "ticket": batch["ticket"][batch_slice],
                        "cell": min_hash.astype(np.int64) % _N_CELLS,
                        "subcell": second_min_hash.astype(np.int64),
                        "n_terms": n_terms,
                        "n_ids": n_ids.astype(np.int64),
                        "ids": batches.to_binary(ids, n_ids),
                    }
                )

    hashed_docs = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("ticket"), "text"
    )
    schema = (
        f"doc_id {hashed_docs.dtypes[0][1]}, ticket long, cell long, subcell long, "
        "n_terms long, n_ids long, ids binary"
    )
    return checkpoint_and_free_shuffle(
        hashed_docs.mapInArrow(encode_batches, schema), "token-ids"
    )


def _compute_idf(
    shards: DataFrame, vocabulary: _Vocabulary, n_docs: int, n_words: int
) -> DataFrame:
    """Return the BM25 ``idf`` of the distinct terms in each ``shard`` and term ``range``, in term order.

    Spark reuses one shuffle of the token ids for counting and packing, as long as both group the same
    columns in the same query. So no columns are pruned from ``shards``, and the result is not persisted.
    """
    n_ranges = n_words // _TERMS_PER_RANGE + 1

    def count_doc_freqs(shard: pa.Table) -> pa.Table:
        terms, n_terms = vocabulary.terms(
            *batches.from_binary(shard["ids"], vocabulary.id_type)
        )
        postings, _ = batches.value_counts(
            terms.astype(np.int64) << 31 | batches.segment_ids(n_terms)
        )
        terms, doc_freqs = batches.value_counts(postings >> 31)
        ranges, sizes = batches.value_counts(terms * n_ranges >> 31)
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(ranges)),
                "range": ranges,
                "terms": batches.to_binary(terms.astype(np.uint32), sizes),
                "holders": batches.to_binary(doc_freqs.astype(np.uint32), sizes),
            }
        )

    def compute_range_idf(range_counts: pa.Table) -> pa.Table:
        terms, sizes = batches.from_binary(range_counts["terms"], np.uint32)
        term_indices = np.unique(terms, return_inverse=True)[1]
        doc_freqs = np.bincount(
            term_indices, batches.from_binary(range_counts["holders"], np.uint32)[0]
        )
        idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))[term_indices]
        return range_counts.select(["shard", "range"]).append_column(
            "idf", batches.to_binary(idf, sizes)
        )

    partial_counts = shards.groupBy("shard").applyInArrow(
        count_doc_freqs, "shard long, range long, terms binary, holders binary"
    )
    return partial_counts.groupBy("range").applyInArrow(
        compute_range_idf, "shard long, range long, idf binary"
    )


def _assign_shards(encoded: DataFrame, shard_tokens: int) -> DataFrame:
    """Assign each document a ``shard`` by hashing it to a position in its sub-bucket's cumulative weight range."""
    spark = encoded.sparkSession
    weight = F.sum(F.col("n_ids") + _DOC_OVERHEAD)
    cells = encoded.groupBy("cell").agg(
        F.ceil(weight * _PARTS_PER_SHARD / shard_tokens).alias("n_parts")
    )
    bucketed = encoded.join(F.broadcast(spark.createDataFrame(cells.toArrow())), "cell")
    bucketed = bucketed.withColumn("part", F.pmod("subcell", "n_parts"))
    parts = bucketed.groupBy("cell", "part").agg(weight.alias("weight")).toArrow()
    parts = parts.sort_by([("cell", "ascending"), ("part", "ascending")])
    parts = parts.append_column(
        "before", pa.array(batches.counts_to_offsets(parts["weight"].to_numpy())[:-1])
    )
    with_offsets = with_salt(bucketed, "ticket").join(
        F.broadcast(spark.createDataFrame(parts)), ["cell", "part"]
    )
    shard = F.floor(
        (F.col("before") + F.pmod(F.xxhash64("ticket", "bundle"), "weight"))
        / shard_tokens
    )
    return with_offsets.select(shard.alias("shard"), "doc_id", "ticket", "ids")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk. Each token is in exactly one chunk.

    A document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A chunk
    holds ``length`` tokens from position ``start``, stored in ``ids`` as little-endian 32-bit integers,
    and is placed at ``offset`` in sequence ``sequence_id``. Sequence ids are not contiguous across
    shards. The result is independent of input order and partitioning; ties between neighbours are
    broken by row hash.

    A null or empty text is encoded as just ``end_id``. A long text spans as many sequences as needed.
    Rows with null or duplicate ids and fully duplicate rows are all packed; duplicate rows share a
    sequence only if no other documents remain in their shard. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    ends_word = Encoder(tokenizer_json).ends_word
    ends_word = np.pad(ends_word, (0, max(0, end_id + 1 - len(ends_word))))
    ends_word[end_id] = True
    vocabulary = _Vocabulary(ends_word)

    encoded = _encode_documents(docs, tokenizer_json, vocabulary, end_id)
    n_docs, n_words, mean_terms = encoded.agg(
        F.count("*"), F.sum("n_terms"), F.avg("n_terms")
    ).first()
    shards = _assign_shards(encoded, shard_tokens)
    idf_weights = _compute_idf(shards, vocabulary, n_docs, n_words or 0)

    def pack_shard(shard: pa.Table, shard_idf: pa.Table) -> pa.Table:
        shard = shard.sort_by("ticket")
        ids, n_ids = batches.from_binary(shard["ids"], vocabulary.id_type)
        terms, n_terms = vocabulary.terms(ids, n_ids)
        idf, _ = batches.from_binary(shard_idf.sort_by("range")["idf"], np.float64)
        index = Bm25Index(
            np.unique(terms, return_inverse=True)[1], n_terms, idf, mean_terms
        )
        chunks = fill_sequences(
            index, n_ids, shard["ticket"].to_numpy(), sequence_tokens
        )
        doc, start, length, sequence, offset = np.array(list(chunks)).T
        chunk_starts = batches.counts_to_offsets(n_ids)[doc] + start
        packed = np.concatenate(
            [ids[begin:end] for begin, end in zip(chunk_starts, chunk_starts + length)],
            dtype="<u4",
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(doc),
                "start": start,
                "length": length,
                "doc_tokens": n_ids[doc],
                "sequence_id": shard["shard"][0].as_py() << 32 | sequence,
                "offset": offset,
                "ids": batches.to_binary(packed, length),
            }
        )

    schema = (
        f"doc_id {encoded.dtypes[0][1]}, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, ids binary"
    )
    return (
        shards.groupBy("shard")
        .cogroup(idf_weights.groupBy("shard"))
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
