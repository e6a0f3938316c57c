"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each element generates an exponentially distributed value per register. A register stores the
minimum, quantized to a power of ``BASE`` and clipped to one byte. Sketches merge by element-wise
maximum, and the probability that two sets match in a register is at least their Jaccard similarity.
"""

import numpy as np

from lakeprep.llm.text import hash_words

NUM_REGISTERS = 256
# With this base, one byte covers minima from 16 down to 2**-28, enough for many millions of elements.
BASE = 2 ** (1 / 8)
_LARGEST_MINIMUM = 16.0

# Enough points to fill every register with high probability.
_NUM_POINTS = 8 * NUM_REGISTERS
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SIMILARITY_GRID = np.linspace(0, 1, 65)


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles, lowercasing ASCII.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    word_hashes = hash_words(text.lower().split())
    num_shingles = max(len(word_hashes) - width + 1, min(len(word_hashes), 1))
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        shingles = (
            _splitmix64_finalize(shingles) + word_hashes[offset : offset + num_shingles]
        )
    shingles = np.sort(shingles)
    return (
        shingles[np.append(True, shingles[1:] != shingles[:-1])]
        if num_shingles
        else shingles
    )


def sketch(elements: np.ndarray) -> np.ndarray:
    """Compute the SetSketch registers for a set of hashes.

    Each element generates increasing points with exponential spacing, each assigned to a random
    register. It stops once its points exceed all register minima, so most elements of a large set
    generate only one point.
    """
    minima = np.full(NUM_REGISTERS, _LARGEST_MINIMUM)
    last_points = np.zeros(len(elements))
    num_generated = 0
    while len(elements):
        steps = (
            -(-_NUM_POINTS // len(elements))
            if num_generated == 0
            else max(num_generated // 2, 2)
        )
        state_offsets = (
            np.arange(num_generated + 1, num_generated + steps + 1, dtype=np.uint64)
            * _GOLDEN_GAMMA
        )
        bits = _splitmix64_finalize(elements + state_offsets[:, None])
        uniform = ((bits >> np.uint64(11)).view(np.int64) + 0.5) * 2.0**-53
        points = last_points + np.cumsum(np.log(uniform), axis=0) * (-1 / NUM_REGISTERS)
        np.minimum.at(
            minima, (bits.view(np.int64) & (NUM_REGISTERS - 1)).ravel(), points.ravel()
        )
        is_active = points[-1] < minima.max()
        elements = elements[is_active]
        last_points = points[-1][is_active]
        num_generated = num_generated + steps
    return np.clip(np.log(_LARGEST_MINIMUM / minima) / np.log(BASE), 0, 255).astype(
        np.uint8
    )


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest band width with a false negative rate <= ``miss_rate`` at the threshold."""
    widths = range(1, NUM_REGISTERS + 1)
    valid_widths = (
        n for n in widths if (1 - threshold**n) ** (NUM_REGISTERS // n) <= miss_rate
    )
    return max(valid_widths, default=1)


def estimate_similarity(
    left: np.ndarray,
    right: np.ndarray,
    sizes: tuple[np.ndarray, np.ndarray],
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood similarity and a log-likelihood ratio for each sketch pair.

    The likelihood models the counts of greater, smaller and equal registers given both set sizes.
    The ratio compares the overall maximum likelihood with the maximum at or above the threshold,
    so its log is 0 for a pair whose estimate meets the threshold.
    """
    num_greater = (left > right).sum(axis=1, keepdims=True)
    num_smaller = (left < right).sum(axis=1, keepdims=True)
    u = (sizes[0] / (sizes[0] + sizes[1]))[:, None]
    v = 1 - u
    max_similarity = np.minimum(u / v, v / u)
    capped_threshold = np.minimum(threshold, max_similarity)
    similarity = np.hstack([_SIMILARITY_GRID * max_similarity, capped_threshold])
    p_greater = _prob_register_greater(u - v * similarity)
    p_smaller = _prob_register_greater(v - u * similarity)
    log_likelihood = (
        num_greater * np.log(p_greater)
        + num_smaller * np.log(p_smaller)
        + (NUM_REGISTERS - num_greater - num_smaller) * np.log1p(-p_greater - p_smaller)
    )
    best_idx = log_likelihood.argmax(axis=1)[:, None]
    log_ratio = log_likelihood.max(axis=1) - np.where(
        similarity >= capped_threshold, log_likelihood, -np.inf
    ).max(1)
    return np.take_along_axis(similarity, best_idx, 1)[:, 0], log_ratio


def _prob_register_greater(unique_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater, given its unique share of the union."""
    return np.maximum(
        -np.log1p(-unique_fraction * (BASE - 1) / BASE) / np.log(BASE), 1e-12
    )


def _splitmix64_finalize(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))
