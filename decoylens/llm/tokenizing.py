"""Batch tokenization that encodes each distinct word only once."""

import json
import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from decoylens.llm import arrays

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

_WORDS_PER_CALL = 256

# Fits about a million words and their ids. Common words appear early, so nothing is evicted.
_MAX_CACHE_BYTES = 48 << 20


class Encoder:
    """Caching encoder that matches a ``tokenizers`` definition's output, without special tokens.

    A plain byte-level tokenizer never merges across a word's leading space, so texts are split
    there and the words, mostly duplicates, are cached. Other tokenizers encode each text whole.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._starts_word = _safe_word_start_bytes(json.loads(definition))
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self._starts_word.any():
            return [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()]
        data, offsets = arrays.flatten_texts(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (data[:-1] == ord(" ")) & self._starts_word[data[1:]]
        is_word_start[offsets] = is_word_start[offsets - 1] = False
        # A text's prefix, up to its first split, has no leading space and is encoded separately.
        splits = is_word_start.copy()
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        is_word = is_word_start[splits[:-1]]
        word_starts = splits[:-1][is_word]
        first_words = np.searchsorted(word_starts, offsets)
        prefix_stops = np.minimum(
            np.append(word_starts, len(data))[first_words[:-1]], offsets[1:]
        )

        words = arrays.unflatten_texts(data, splits).filter(is_word).dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        bounds, ids = ids.offsets.to_numpy()[first_words], ids.values.to_numpy()
        prefixes = (
            data[start:stop].tobytes().decode()
            for start, stop in zip(offsets, prefix_stops)
        )
        return [
            np.concatenate([np.array(self._ids(prefix), np.uint32), ids[start:stop]])
            for prefix, (start, stop) in zip(prefixes, pairwise(bounds))
        ]

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        positions = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(positions) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if self._known_words.nbytes + self._known_ids.nbytes < _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then split the ids by word using each token's byte length."""
        data, offsets = arrays.flatten_texts(words)
        batch_ranges = pairwise([*offsets[:-1:_WORDS_PER_CALL], len(data)])
        batch_ids = (
            self._ids(data[start:stop].tobytes().decode())
            for start, stop in batch_ranges
        )
        ids = np.fromiter(chain.from_iterable(batch_ids), np.uint32)
        bounds = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(bounds, ids)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _safe_word_start_bytes(definition: dict) -> np.ndarray:
    """Return a mask of bytes whose preceding space is a safe split point; all false if in doubt."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(
            token["content"].isascii() and " " not in token["content"]
            for token in added_tokens
        )
        and not any(token["rstrip"] for token in added_tokens)
    )
    is_safe = (np.arange(256) > ord(" ")) & is_plain_byte_level
    is_safe[
        _WHITESPACE_LEAD_BYTES
        + [token["content"].encode()[0] for token in added_tokens]
    ] = False
    return is_safe
