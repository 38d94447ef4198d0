"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

from decoylens.llm import arrays


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each item's label on the path that maximizes total score minus switching penalties.

    ``scores`` has a row per label and a column per item, with the sequences concatenated. Ties keep
    the current label, or else take the lowest. Sequences are decoded in lockstep, sorted longest
    first, so the active ones always form a prefix of the batch.
    """
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    timesteps = arrays.concat_ranges(np.zeros_like(lengths), lengths)
    bounds = arrays.lengths_to_offsets(np.bincount(timesteps))
    packed_indices = bounds[timesteps] + np.repeat(length_ranks, lengths)
    step_ranges = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))

    # Score of the best path ending in each label, relative to the best path over all labels.
    path_scores = np.empty_like(scores)
    path_scores[:, packed_indices] = scores
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, stop in step_ranges:
        current = path_scores[:, start:stop]
        current += np.maximum(previous[:, : stop - start], -penalty)
        current -= np.maximum.reduce(current)
        previous = current

    labels = path_scores.argmax(axis=0)
    keeps_label = path_scores >= -penalty
    indices = np.arange(len(labels))
    next_labels = labels[:0]
    for start, stop in reversed(step_ranges):
        active = slice(start, start + len(next_labels))
        np.copyto(
            labels[active], next_labels, where=keeps_label[next_labels, indices[active]]
        )
        next_labels = labels[start:stop]
    return labels[packed_indices]
