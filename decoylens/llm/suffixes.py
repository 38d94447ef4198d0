"""Suffix array construction for a single partition of a corpus."""

import numpy as np

from decoylens.llm.arrays import change_mask, sliding_byte_windows, lengths_to_offsets


def two_stage_sort(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort ``positions`` by the first ``depth`` bytes of the suffix starting at each one.

    Only S-type suffixes (those smaller than their successor) are sorted directly. The order of the
    remaining L-type suffixes is induced from their successors in one scan of the first-byte buckets.
    """
    # The sentinel bytes ensure that every chain of successors reaches an S-type suffix.
    data = np.append(data, np.array([0, 255], np.uint8))
    is_s_type = _smaller_than_successor(data)
    is_requested = np.zeros(len(is_s_type), bool)
    is_requested[positions] = True
    is_needed = _with_successors(is_requested, is_s_type)
    s_order = _sort_directly(data, np.flatnonzero(is_needed & is_s_type), depth)
    order = _induced_sort(data, s_order, is_needed & ~is_s_type)
    return order[is_requested[order]]


def common_prefix_lengths(
    data: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP array: the bytes each suffix shares with the previous one, up to ``depth``."""
    windows = sliding_byte_windows(data, padding=depth)
    lcp = np.zeros(len(order), np.int32)
    matching = np.arange(1, len(order))
    for offset in range(0, depth, 8):
        difference = (
            windows[order[matching] + offset] ^ windows[order[matching - 1] + offset]
        )
        trailing_zeros = np.bitwise_count(~difference & (difference - 1))
        lcp[matching] += trailing_zeros // 8
        matching = matching[difference == 0]
    return np.minimum(lcp, depth)


def doubling_sort(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a token stream's suffix array by prefix doubling, comparing up to ``depth`` tokens.

    Also returns a rank for each entry. Suffixes with the same first ``depth`` tokens share a rank
    and stay in stream order.
    """
    ranks = np.unique(tokens, return_inverse=True)[1] + 1
    prefix_len = 1
    while prefix_len < depth:
        step = min(prefix_len, depth - prefix_len)
        rank_pairs = ranks * (len(tokens) + 1)
        rank_pairs[:-step] += ranks[step:]
        ranks = np.unique(rank_pairs, return_inverse=True)[1] + 1
        prefix_len = prefix_len + step
    ranks, order = np.divmod(
        np.sort(ranks * len(tokens) + np.arange(len(tokens))), len(tokens)
    )
    return order, ranks


def _smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """Return the S-type mask; in a run of equal bytes, the next different byte sets the type."""
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    return np.repeat(data[run_ends] < data[run_ends + 1], np.diff(run_ends, prepend=-1))


def _with_successors(is_requested: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend the mask with the successors needed to induce the requested suffixes."""
    is_needed = is_requested.copy()
    missing = (
        np.flatnonzero(is_requested[:-1] & ~is_s_type[:-1] & ~is_requested[1:]) + 1
    )
    while len(missing):
        is_needed[missing] = True
        missing = missing[~is_s_type[missing]] + 1
        missing = missing[~is_needed[missing]]
    return is_needed


def _sort_directly(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes a few bytes at a time, refining only those that are still tied."""
    windows = sliding_byte_windows(data, ">u8", padding=depth)
    step = (63 - len(order).bit_length()) // 8
    tied = np.arange(len(order))
    group_ids = np.zeros(len(order), np.uint64)
    for offset in range(0, depth, step):
        suffixes = order[tied]
        keys = (group_ids << 8 * step) | (windows[suffixes + offset] >> 64 - 8 * step)
        key_order = np.argsort(keys)
        order[tied] = suffixes[key_order]
        is_group_start = change_mask(keys[key_order])
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        group_ids = np.cumsum(is_group_start[still_tied], dtype=np.uint64)
    return order


def _induced_sort(
    data: np.ndarray, s_order: np.ndarray, is_l_type: np.ndarray
) -> np.ndarray:
    """Scan buckets in ascending order, appending each suffix's L-type predecessor to its bucket."""
    s_counts = np.bincount(data[s_order], minlength=256)
    l_counts = np.bincount(data[:-1][is_l_type], minlength=256)
    bounds = lengths_to_offsets(s_counts + l_counts)
    order = np.empty(bounds[-1], np.int64)
    # Place the sorted S-type suffixes at the end of their buckets.
    order[np.arange(len(s_order)) + np.cumsum(l_counts)[data[s_order]]] = s_order
    heads = bounds[:-1].copy()

    def induce_range(start: int, stop: int) -> int:
        predecessors = order[start:stop] - 1
        predecessors = predecessors[(predecessors >= 0) & is_l_type[predecessors]]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        counts = np.bincount(data[predecessors], minlength=256)
        order[
            np.arange(len(predecessors))
            + (heads - lengths_to_offsets(counts)[:-1])[data[predecessors]]
        ] = predecessors
        heads[:] += counts
        return stop

    for byte in np.flatnonzero(np.diff(bounds)):
        cursor = bounds[byte]
        while cursor < heads[byte]:
            cursor = induce_range(cursor, heads[byte])
        induce_range(cursor, bounds[byte + 1])
    return order
