"""Encode batches of texts as token ids, using a ``tokenizers`` vocabulary file.

A tokenizer that uses an end-of-word suffix and discards whitespace encodes each word independently.
Words repeat heavily in a corpus, so each worker caches their token ids and calls the tokenizer only
on cache misses, which is about ten times faster. Other tokenizers fall back to encoding whole texts.
"""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from talkgauge.llm import batches

WORD_CACHE_SIZE = 2**20

# Slice sizes for each step, chosen to fit in the CPU cache.
_CALL_BYTES = 2**20
_SPLIT_BYTES = 2**17
_LINE_BYTES = 2**16
_COMBINING_MARK_LEAD_BYTE = "\N{COMBINING GRAVE ACCENT}".encode()[0]
_PLAIN_WORD = "^[ \n][a-zß-öø-ÿа-я]+$"
_PROBE_TEXT = " Été süß слово The Word,  and\tone's 2nd\nLINE.. "


class Encoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens."""

    def __init__(self, definition: str, remembered_words: int = WORD_CACHE_SIZE):
        # A Spark task gets one core, so the tokenizer's own threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model_alone = Tokenizer(self._tokenizer.model)
        self._model_alone.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self._added = [
            token.content.lower().encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._capacity = remembered_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        vocabulary = self._tokenizer.get_vocab()
        self.ends_word = np.ones(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if not token.endswith(suffix)
            ]
        ] = False
        probe = pa.array([_PROBE_TEXT])
        expected = self._ask(probe).flatten()
        self._by_word = bool(suffix) and np.array_equal(
            self._encode_by_word(probe)[0], expected
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text, treating null as empty."""
        if self._by_word:
            return self._encode_by_word(texts)
        ids = self._ask(texts.fill_null(""))
        return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()

    def _ask(self, texts: pa.Array) -> pa.Array:
        """Encode texts with the full tokenizer, returning one list of token ids per text."""
        id_arrays = []
        for batch_slice in batches.iter_batch_slices(texts, _CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(id_arrays)

    def _ask_plain(self, words: pa.Array) -> pa.Array:
        """Encode lowercase words, which need no normalisation and have one end-of-word token each."""
        lines = (
            batches.from_binary(words[batch_slice], np.uint8)[0]
            for batch_slice in batches.iter_batch_slices(words, _LINE_BYTES)
        )
        encodings = (
            self._model_alone.encode_batch_fast([line.tobytes().decode()])[0]
            for line in lines
        )
        ids = np.concatenate(
            [np.array(encoding.ids, np.uint32) for encoding in encodings]
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self.ends_word[ids]) + 1), ids
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, each with its leading space, and return them with per-text counts.

        Word-level tokenizers also lowercase and split off punctuation. Doing that here for plain ASCII
        reduces the number of distinct words to cache. A letter before a combining mark is not
        lowercased, and both steps are skipped for any slice of texts that contains an added token.
        """
        data, n_bytes = batches.texts_to_bytes(texts)
        is_start = ~batches.is_word_byte(data)
        is_start[batches.counts_to_offsets(n_bytes)[:-1]] = True
        is_uppercase = (
            (data >= ord("A"))
            & (data <= ord("Z"))
            & (np.roll(data, -1) < _COMBINING_MARK_LEAD_BYTE)
        )
        lowercased = data + is_uppercase.view(np.uint8) * (ord("a") - ord("A"))
        if not any(map(lowercased.tobytes().__contains__, self._added)):
            is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
            is_word_boundary = np.roll(is_letter, 1) & (
                (data < ord("A")) | (data > ord("z")) & (data < 127)
            )
            data = lowercased
            is_start = is_start | is_word_boundary
        starts = np.flatnonzero(is_start)
        words = batches.to_binary(data, np.diff(starts, append=len(data))).view(
            pa.string()
        )
        return words, batches.count_per_segment(starts, n_bytes)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, n_words = zip(
            *(
                self._split(texts[batch_slice])
                for batch_slice in batches.iter_batch_slices(texts, _SPLIT_BYTES)
            )
        )
        dict_encoded = pa.concat_arrays(words).dictionary_encode()
        n_words = np.concatenate(n_words)
        cache_hits = pc.index_in(self._words, value_set=dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[cache_hits.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_hits.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            dict_encoded.dictionary.take(cache_misses), _PLAIN_WORD
        ).to_numpy(False)
        cache_misses = np.append(cache_misses[is_plain], cache_misses[~is_plain])
        n_plain = is_plain.sum()
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = dict_encoded.dictionary.take(cache_misses)
        new_ids = self._ask_plain(new_words[:n_plain]), self._ask(new_words[n_plain:])
        all_ids = pa.concat_arrays([self._ids, *new_ids])
        self._words = pa.concat_arrays([self._words, new_words])[: self._capacity]
        self._ids = all_ids[: self._capacity]
        ids = all_ids.take(cache_indices).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[batches.counts_to_offsets(n_words)]
        )
