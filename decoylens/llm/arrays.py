"""Array helpers for tasks that process Arrow batches of text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd-valued constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield balanced row slices of up to roughly ``max_bytes``, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    if len(sizes):
        total_bytes = sizes.sum()
        slice_ids = (
            (np.cumsum(sizes) - sizes) * -(-total_bytes // max_bytes) // total_bytes
        )
        yield from (
            slice(*bounds)
            for bounds in pairwise([*run_starts(slice_ids).tolist(), len(sizes)])
        )


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to roughly ``max_bytes`` of the text column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], max_bytes):
            yield batch[row_slice]


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no key spans multiple batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_key_start = int(run_starts(batch[key].to_numpy())[-1])
        if last_key_start or (buffered and buffered[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_key_start]])
            buffered = []
        buffered.append(batch[last_key_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets, including the end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten_texts`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(change_mask(values))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of runs of true values, splitting runs at ``offsets``."""
    before = np.append(False, mask)
    after = np.append(mask, False)
    is_boundary = before != after
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)


def sliding_byte_windows(
    data: np.ndarray, dtype: str = "<u8", padding: int = 0
) -> np.ndarray:
    """Return the 8-byte window at each position as an integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixer with full avalanche."""
    for multiplier in _MIX_MULTIPLIERS:
        values = values ^ (values >> 30)
        values *= multiplier
    return values ^ (values >> 31)


def hash_ngrams(item_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``item_hashes``, which must be well-mixed 64-bit integers."""
    num_ngrams = max(len(item_hashes) - ngram_size + 1, 0)
    hashes = np.ones(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        hashes *= _GOLDEN_GAMMA
        hashes += item_hashes[offset : offset + num_ngrams]
    return hashes


def hash_byte_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of ``ngram_size`` consecutive bytes."""
    window_hashes = mix64(
        sliding_byte_windows(data) & _LOW_BYTE_MASKS[min(ngram_size, 8)]
    )
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in [*range(0, ngram_size - 8, 8), max(ngram_size - 8, 0)]:
        hashes *= _GOLDEN_GAMMA
        hashes += window_hashes[offset : offset + len(hashes)]
    return hashes


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split flattened texts on ASCII whitespace and return each word's 64-bit hash and offset."""
    starts, stops = find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    windows = sliding_byte_windows(data)
    lengths = stops - starts
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64)

    long_word_idx = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_block_counts)
    block_offsets = 8 * concat_ranges(
        np.ones_like(extra_block_counts), extra_block_counts
    )
    blocks = (
        windows[starts[word_idx] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
    )
    np.add.at(hashes, word_idx, mix64(mix64(blocks) + block_offsets.view(np.uint64)))
    return mix64(hashes), starts
