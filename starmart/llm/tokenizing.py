"""Encode texts with a `tokenizers` vocabulary, caching the token ids of each distinct word."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from starmart.llm.tasks import sizes_to_offsets, text_slices

TOKEN_IDS_TYPE = pa.list_(pa.int32())
MAX_MEMO_BYTES = 16 << 20

_ENCODE_BATCH_SIZE = 16 << 10


def _byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    return np.array(
        [any(low <= byte <= high for low, high in ranges) for byte in range(256)]
    )


_IS_LETTER = _byte_class((ord("A"), ord("Z")), (ord("a"), ord("z")))
_IS_VISIBLE = _byte_class((ord("!"), ord("~")))
# UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
_STARTS_VISIBLE_PAIR = _byte_class((0xC3, 0xDF))


class Encoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation.

    A byte-level BPE pre-tokenizes with a regex and never merges across the splits. Texts can
    therefore be split wherever that regex is guaranteed to split, and each distinct word is
    encoded once and cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_at_words(self._tokenizer)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        if not self._by_words:
            text_list = texts.to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                text_list, add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
        words, word_offsets = _pre_tokenize(texts)
        ids = self._ids_of(words)
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = encoded.dictionary[num_cached:].cast(pa.string())
        new_ids = [
            self._encode_words(new_words[batch])
            for batch in text_slices(new_words, _ENCODE_BATCH_SIZE)
        ]
        self._words, self._ids = encoded.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        ids = self._ids.take(encoded.indices[num_cached:])
        # Frequent words tend to be cached first, so evict the newest entries.
        while self._words.nbytes + self._ids.nbytes > MAX_MEMO_BYTES:
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        # The worker is reused, and Arrow's pool would otherwise retain the hash table's memory.
        pa.default_memory_pool().release_unused()
        return ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), pa.array(encoding.ids, pa.int32())
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return Encoder(definition)


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(tokenizer.model, models.BPE)
        and not tokenizer.model.dropout
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(" \n.,")
            for token in added_tokens
        )
    )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with each text's offset into it.

    A word ends before a space or line feed that follows a visible character, and before a full
    stop or comma that follows an ASCII letter.
    """
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_bytes, prev2_bytes = (
        data.take(space_indices - lag, mode="clip") for lag in (1, 2)
    )
    is_boundary[space_indices] = (
        _IS_VISIBLE[prev_bytes] | _STARTS_VISIBLE_PAIR[prev2_bytes]
    )
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punct_indices] = _IS_LETTER[data[punct_indices - 1]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, buffers
    ), np.searchsorted(boundaries, text_offsets)
