"""Encode whole texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from marketlens.llm import arrays

ID_TYPE = np.dtype("<u4")

_PORTION_BYTES = 4 << 20
_MOST_KNOWN_WORDS = 1_500_000
_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's  a\ttest:\n\n(naïve) 12 34 x\r\n"


class TextEncoder:
    """Encodes texts without adding special tokens.

    Most words in a corpus are repeats. If the tokenizer drops whitespace and encodes each word
    independently, each distinct word is encoded once and its ids are cached.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._encodes_words_alone()
        if self._by_word:
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._separator = self._tokenizer.token_to_id("\n")
            self._forget_words()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. A null text yields an empty array."""
        texts = pc.fill_null(texts, "")
        if not self._by_word:
            yield from (self._ids(text.as_py()) for text in texts)
            return
        for chunk in arrays.iter_text_slices(texts, _PORTION_BYTES):
            words = pc.ascii_split_whitespace(texts[chunk])
            cache_indices = self._numbers(words.flatten().cast(pa.string()))
            ids_by_word = self._word_ids.take(cache_indices)
            ids = ids_by_word.values.to_numpy()
            bounds = ids_by_word.offsets.to_numpy()[words.offsets.to_numpy()]
            yield from (ids[start:end] for start, end in pairwise(bounds))

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _encodes_words_alone(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        ids_by_word = np.concatenate([self._ids(word) for word in _PROBE_TEXT.split()])
        return np.array_equal(self._ids(_PROBE_TEXT), ids_by_word) and all(
            token.content.split() == [token.content] for token in added_tokens
        )

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the cache, adding any words that are not cached yet."""
        if len(self._words) > _MOST_KNOWN_WORDS:
            self._forget_words()
        dict_array = words.dictionary_encode()
        cached_codes = pc.fill_null(
            pc.index_in(self._words, dict_array.dictionary), -1
        ).to_numpy()
        cache_indices = np.full(len(dict_array.dictionary), -1, np.int32)
        cache_indices[cached_codes[cached_codes >= 0]] = np.flatnonzero(
            cached_codes >= 0
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._words) + np.arange(is_new.sum())
        if is_new.any():
            self._learn(dict_array.dictionary.filter(is_new))
        return cache_indices[dict_array.indices.to_numpy()]

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache words in batches, using a separator token to mark each word's start."""
        batches = arrays.to_list_array(np.arange(0, len(words), _WORDS_PER_CALL), words)
        batch_texts = pc.binary_join(batches, "\n").to_pylist()
        ids = np.concatenate([self._ids(f"\n{text}") for text in batch_texts])
        is_separator = ids == self._separator
        starts = np.flatnonzero(is_separator) - np.arange(len(words))
        self._words = pa.concat_arrays([self._words, words])
        ids_by_word = arrays.to_list_array(starts, ids[~is_separator])
        self._word_ids = pa.concat_arrays([self._word_ids, ids_by_word])
