"""Tokenization from a ``tokenizers`` file, with per-word caching when it gives identical ids."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from blobpack.llm import arrays

_WORD_CACHE_SIZE = 3_000_000
_WORD_BATCH_SIZE = 512
_PROBE_TEXT = " Two  words,\tit's 12 34\r\nÜber \x0b\x0c é - (z). "


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Disable parallelism by default because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TokenEncoder:
    """Encodes texts to token ids without adding special tokens.

    Some tokenizers split on whitespace and discard it, so a text's ids are the concatenated ids of
    its words. For these tokenizers, encoded words are kept in a bounded cache.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = load_tokenizer(tokenizer_json)
        per_word_ids = [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]
        self._ignores_space = self._ids(_PROBE_TEXT) == per_word_ids
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets of each text."""
        if not self._ignores_space:
            ids = pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
            return arrays.list_view(ids)
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._look_up(words.dictionary)
        ids, offsets = arrays.list_view(
            self._codes.take(cache_indices).take(words.indices)
        )
        return ids, offsets[word_lists.offsets.to_numpy()]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words, self._codes = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any misses."""
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(matches >= 0)
        cache_indices[matches[hits]] = hits
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(start, _WORD_BATCH_SIZE)
            for start in range(0, len(misses), _WORD_BATCH_SIZE)
        )
        self._codes = pa.concat_arrays([self._codes, *map(self._encode_words, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        return cache_indices

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoded = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        return arrays.list_array(np.array(encoded.ids, np.int32), offsets)
