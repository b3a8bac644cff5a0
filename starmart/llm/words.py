"""Tokenize texts into arrays of word hashes."""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class Words(NamedTuple):
    """The words of a batch of texts, in order, as parallel arrays of hashes and row indices."""

    hashes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Lower-case texts and split on whitespace and ASCII punctuation. Nulls yield no words."""
    lowercased = pc.utf8_lower(texts.fill_null(""))
    _, offsets, data = lowercased.buffers()
    without_punctuation = pa.py_buffer(
        data.to_pybytes().translate(_PUNCTUATION_TO_SPACE)
    )
    word_lists = pc.utf8_split_whitespace(
        pa.Array.from_buffers(
            lowercased.type, len(lowercased), [None, offsets, without_punctuation]
        )
    )
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    vocab_hashes = hash_words(
        encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    return Words(
        vocab_hashes[encoded.indices.to_numpy()[is_word]],
        pc.list_parent_indices(word_lists).to_numpy()[is_word].astype(np.int32),
    )


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each UTF-8 encoded word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values.

    `mix64(prefix_hash) + word_hash` extends the hash of a word sequence by one word.
    """
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
