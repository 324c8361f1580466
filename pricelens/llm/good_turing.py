"""Good-Turing discounting for low counts, using Katz's formulation. Counts above MAX_DISCOUNTED are not discounted."""

import numpy as np

MAX_DISCOUNTED = 5

_FALLBACK_REDUCTION = 0.5


def count_frequencies(counts: np.ndarray) -> np.ndarray:
    """Return the frequency of frequencies: index r holds the number of counts equal to r, up to MAX_DISCOUNTED + 1."""
    return np.bincount(
        counts[counts <= MAX_DISCOUNTED + 1], minlength=MAX_DISCOUNTED + 2
    )


def reductions(frequencies: np.ndarray) -> np.ndarray:
    """Return the absolute discount for each count r, indexed by r. The total discounted mass equals the singleton mass.

    Falls back to subtracting 0.5 where the frequencies are too noisy to give a discount ratio between 0 and 1, as in a
    very small or heavily duplicated corpus.
    """
    counts = np.arange(1, MAX_DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        adjusted_counts = (counts + 1) * frequencies[2:] / frequencies[1:-1]
        katz_correction = (MAX_DISCOUNTED + 1) * frequencies[-1] / frequencies[1]
        discount_ratio = (adjusted_counts / counts - katz_correction) / (
            1 - katz_correction
        )
    is_valid = (katz_correction < 1) & (discount_ratio > 0) & (discount_ratio < 1)
    return np.pad(
        np.where(is_valid, counts * (1 - discount_ratio), _FALLBACK_REDUCTION), 1
    )


def discounted(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Subtract the discounts computed by `reductions` from the counts."""
    return counts - discounts[np.minimum(counts, MAX_DISCOUNTED + 1)]
