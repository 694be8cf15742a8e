"""Build each document's set of word shingles, ordered by ascending document frequency in the corpus.

Exploding to one row per shingle would shuffle several times the corpus size. Instead, documents are
partitioned into *blocks* and shingle hashes into *stripes*, both of bounded size. Each block
pre-aggregates its shingle counts into one packed row per stripe, so even a very frequent shingle is
shuffled only once per block. Each stripe sums the partial counts and returns a one-byte frequency
bucket per shingle.
"""

from fractions import Fraction
from hashlib import blake2b
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkgauge.llm import batches
from talkgauge.llm.corpus import (
    with_row_key,
    checkpoint_and_free_shuffle,
    text_or_empty,
    with_salt,
)

BLOCK_BYTES = 2**22

_SINGLETON_BIT_LENGTH = 1


class _ShingleBlock(NamedTuple):
    """The sorted distinct ``hashes`` of a block; document ``doc[i]`` contains ``hashes[code[i]]``."""

    hashes: np.ndarray
    doc: np.ndarray
    code: np.ndarray


def _shingle_block(texts: pa.ChunkedArray, width: int) -> _ShingleBlock:
    data, n_bytes = batches.texts_to_bytes(pc.ascii_lower(texts))
    starts, lengths = batches.runs(batches.is_word_byte(data))
    word_hashes = batches.span_hashes(data, starts, lengths)
    shingles, counts = batches.shingle_hashes(
        word_hashes, batches.count_per_segment(starts, n_bytes), width
    )
    hashes, codes = np.unique(shingles, return_inverse=True)
    doc_code_pairs, _ = batches.value_counts(batches.segment_ids(counts) << 32 | codes)
    return _ShingleBlock(hashes, doc_code_pairs >> 32, doc_code_pairs & 0xFFFFFFFF)


def _partial_shingle_counts(
    block_id: int, block: _ShingleBlock, n_stripes: int
) -> pa.Table:
    """Return one row per stripe with the low 32 bits of the block's hashes and their document counts.

    A collision of truncated hashes within a stripe only overestimates frequency, which is harmless.
    """
    stripes, counts = batches.value_counts(
        (block.hashes >> 32) * np.uint64(n_stripes) >> 32
    )
    doc_counts = np.minimum(np.bincount(block.code), np.iinfo(np.uint16).max).astype(
        np.uint16
    )
    return pa.table(
        {
            "block": np.full(len(stripes), block_id),
            "stripe": stripes.astype(np.int64),
            "hashes": batches.to_binary(block.hashes.astype(np.uint32), counts),
            "holders": batches.to_binary(doc_counts, counts),
        }
    )


def _merge_shingle_counts(parcels: pa.Table) -> pa.Table:
    """Sum a stripe's partial counts and return the bit length of each shingle's total as its frequency bucket."""
    hashes, counts = batches.from_binary(parcels["hashes"], np.uint32)
    doc_counts, _ = batches.from_binary(parcels["holders"], np.uint16)
    _, codes = np.unique(hashes, return_inverse=True)
    _, bit_lengths = np.frexp(np.bincount(codes, doc_counts))
    freq_buckets = batches.to_binary(bit_lengths.astype(np.uint8)[codes], counts)
    return parcels.select(["block", "stripe"]).append_column("commonness", freq_buckets)


def _build_block_sets(
    docs: pa.Table, frequencies: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    """Build the output rows of :func:`build_ordered_shingle_sets` for one block."""
    block = _shingle_block(docs["text"], width)
    freq_buckets = batches.from_binary(
        frequencies.sort_by("stripe")["commonness"], np.uint8
    )[0][block.code]
    sizes = np.bincount(block.doc, minlength=len(docs))
    n_shared = np.bincount(
        block.doc[freq_buckets > _SINGLETON_BIT_LENGTH], minlength=len(docs)
    )
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    is_candidate = (sizes > 0) & (n_shared >= min_overlap)
    n_shared, n_prefix = (
        n_shared * is_candidate,
        (n_shared - min_overlap + 1) * is_candidate,
    )

    keep_mask = (freq_buckets > _SINGLETON_BIT_LENGTH) & is_candidate[block.doc]
    sorted_keys = np.sort(
        (block.doc[keep_mask] << 8 | freq_buckets[keep_mask]) << 32
        | block.code[keep_mask]
    )
    shared = block.hashes[sorted_keys & 0xFFFFFFFF].view(np.int64)
    shared_offsets = batches.counts_to_offsets(n_shared)

    set_ids = [None] * len(docs)
    group_ids = [None] * len(docs)
    set_hashes = block.hashes[block.code]
    set_offsets = batches.counts_to_offsets(sizes)
    for i in np.flatnonzero(is_candidate):
        group_key = np.append(
            shared[shared_offsets[i] : shared_offsets[i] + n_prefix[i]],
            (sizes[i], n_shared[i]),
        )
        set_ids[i] = blake2b(
            set_hashes[set_offsets[i] : set_offsets[i + 1]], digest_size=16
        ).digest()
        group_ids[i] = blake2b(group_key, digest_size=16).digest()
    prefixes = shared[batches.concat_ranges(shared_offsets[:-1], n_prefix)]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "row_key": docs["row_key"],
            "size": sizes,
            "n_shared": n_shared,
            "set_id": pa.array(set_ids, pa.binary()),
            "group_id": pa.array(group_ids, pa.binary()),
            "prefix": pa.ListArray.from_arrays(
                batches.counts_to_offsets(n_prefix), prefixes
            ),
            "shared": batches.to_binary(shared, n_shared),
        }
    )


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each input row's ``doc_id``, ``row_key``, set ``size`` and the columns for a prefix-filter join.

    ``shared`` packs the ``n_shared`` hashes that also occur in other rows, rarest first; hashes unique
    to a row cannot be in any intersection. Two sets whose similarity reaches ``threshold`` have a
    common hash in their ``prefix`` arrays. Identical sets have the same ``set_id``, and sets with equal
    sizes and prefixes the same ``group_id``. Both are null if a set shares too few hashes to match any other.
    """
    (total_bytes,) = docs.agg(
        F.sum(F.octet_length(text_or_empty()) + batches.ROW_OVERHEAD_BYTES)
    ).first()
    n_blocks = ceil((total_bytes or 1) / block_bytes)
    salted_df = with_salt(with_row_key(docs).drop("row"), "row_key")

    def group_by_block():
        block = F.pmod(F.xxhash64("row_key", "bundle"), F.lit(n_blocks)).alias("block")
        return salted_df.select(block, "doc_id", "row_key", "text").groupBy("block")

    def count_shingles(block: pa.Table) -> pa.Table:
        return _partial_shingle_counts(
            block["block"][0].as_py(), _shingle_block(block["text"], width), n_blocks
        )

    def build_sets(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _build_block_sets(block, frequencies, width, threshold)

    partial_counts_df = group_by_block().applyInArrow(
        count_shingles, "block long, stripe long, hashes binary, holders binary"
    )
    frequencies_df = partial_counts_df.groupBy("stripe").applyInArrow(
        _merge_shingle_counts, "block long, stripe long, commonness binary"
    )
    schema = (
        f"doc_id {docs.select('doc_id').dtypes[0][1]}, row_key string, size long, n_shared long, "
        "set_id binary, group_id binary, prefix array<long>, shared binary"
    )
    return checkpoint_and_free_shuffle(
        group_by_block()
        .cogroup(frequencies_df.groupBy("block"))
        .applyInArrow(build_sets, schema),
        "shingle-sets",
    )
