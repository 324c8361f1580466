"""Bin packing within a single task: best-fit decreasing, improved by bin completion (Korf, 2002 and 2003).

Bin completion fills one bin at a time, starting with the largest remaining item. It branches over the bin's undominated
completions in order of increasing waste, and prunes any branch that wastes too much to beat the best packing so far.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

Bin = tuple[int, ...]


def pack_lengths(lengths: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack lengths from 1 to `capacity` into bins. Never worse than best fit, and optimal given enough `steps`."""
    incumbent = best_fit_decreasing(lengths, capacity)
    min_bins = lower_bound(lengths, capacity)
    if len(incumbent) > min_bins:
        for packing in _BinCompletionSearch(lengths, capacity, steps).packings_below(
            len(incumbent)
        ):
            incumbent = min(incumbent, packing, key=len)
            if len(incumbent) == min_bins:
                break
    return incumbent


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the fullest bin that can fit it."""
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residual_mask = 0
    for length in sorted(lengths, reverse=True):
        residual, best_bin = capacity, []
        if feasible_mask := residual_mask >> length:
            residual = length + _lowest_set_bit(feasible_mask)
            best_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        best_bin.append(length)
        bins_by_residual[residual - length].append(best_bin)
        residual_mask |= 1 << residual - length
    return [tuple(items) for bins in bins_by_residual.values() for items in bins]


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return Martello and Toth's L2 bound: bins for the total length plus unavoidable waste next to large items."""
    counts = Counter(lengths)
    waste = carry = 0
    for residual in range((capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(-(sum(lengths) + waste) // capacity)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class _StepLimitExceeded(Exception):
    """The search exhausted its step budget. Limiting steps rather than time keeps task retries deterministic."""


class _BinCompletionSearch:
    """Depth-first search over the unpacked lengths, tracked as per-length counts and a bitset of available lengths."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int):
        self._lengths = lengths
        self._capacity = capacity
        self._steps = steps
        self._counts = [0] * (capacity + 1)
        self._present = 0
        self._allowed_waste = 0
        self._put_back(lengths)

    def packings_below(self, n_bins: int) -> Iterator[list[Bin]]:
        """Yield successively better packings that use fewer than `n_bins` bins.

        If the step budget runs out, finish the current branch with best fit and yield it, even if it is no better.
        """
        self._allowed_waste = (n_bins - 1) * self._capacity - sum(self._lengths)
        branches, packed = [self._completions(0)], []
        while branches:
            del packed[len(branches) - 1 :]
            try:
                completed_bin, waste = next(branches[-1])
            except StopIteration:
                branches.pop()
                continue
            except _StepLimitExceeded:
                remaining = Counter(self._lengths) - Counter(
                    chain.from_iterable(packed)
                )
                yield packed + best_fit_decreasing(
                    list(remaining.elements()), self._capacity
                )
                return
            packed.append(completed_bin)
            if self._present:
                branches.append(self._completions(waste))
            else:
                self._allowed_waste = waste - self._capacity
                yield list(packed)

    def _completions(self, prior_waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield (bin, cumulative waste) for each completion of the bin containing the largest remaining item.

        A bin's items stay reserved until the generator is resumed.
        """
        largest = self._present.bit_length() - 1
        self._take(largest)
        residual = self._capacity - largest
        for waste in self._possible_wastes(residual):
            if prior_waste + waste > self._allowed_waste:
                break
            max_items = (
                (residual - waste) // _lowest_set_bit(self._present)
                if self._present
                else 0
            )
            for count in range(max_items + 1):
                for completion in self._fillings(residual - waste, count, 1):
                    if (
                        prior_waste + waste <= self._allowed_waste
                        and not self._dominated(completion, waste)
                    ):
                        yield (largest, *completion), prior_waste + waste
        self._put_back([largest])

    def _possible_wastes(self, residual: int) -> Iterator[int]:
        """Yield candidate waste values in ascending order.

        Zero usually succeeds, so it is yielded before deriving the rest from the subset sums of the unpacked lengths.
        """
        yield 0
        subset_sums, candidates = 1, self._present & (1 << residual) - 1
        while candidates:
            self._step()
            length = candidates.bit_length() - 1
            candidates ^= 1 << length
            for _ in range(min(self._counts[length], residual // length)):
                subset_sums |= subset_sums << length & (1 << residual) - 1
        yield from (
            waste
            for waste in range(1, residual + 1)
            if subset_sums >> residual - waste & 1
        )

    def _fillings(self, total: int, count: int, min_length: int) -> Iterator[Bin]:
        """Reserve and yield each combination of `count` lengths of at least `min_length` that sums to `total`.

        The most even splits come first, to save short items for later bins.
        """
        self._step()
        if not count:
            if not total:
                yield ()
            return
        min_length = max(
            min_length, total - (count - 1) * (self._present.bit_length() - 1)
        )
        candidates = (
            (self._present & (2 << total // count) - 1) >> min_length << min_length
        )
        while candidates:
            shortest = candidates.bit_length() - 1
            candidates ^= 1 << shortest
            max_copies = min(self._counts[shortest], count)
            for n_copies in range(1, max_copies + 1):
                self._take(shortest)
                for rest in self._fillings(
                    total - shortest * n_copies, count - n_copies, shortest + 1
                ):
                    yield rest + (shortest,) * n_copies
            self._put_back([shortest] * max_copies)

    def _dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether an unpacked item could be added to `completion`, or replace part of it with no extra waste."""
        single_sums = multi_sums = 0
        for length in completion:
            multi_sums |= (single_sums | multi_sums) << length
            single_sums |= 1 << length
        return bool(multi_sums & self._present) or any(
            (1 | single_sums | multi_sums) << extra & self._present
            for extra in range(1, waste + 1)
        )

    def _step(self) -> None:
        self._steps -= 1
        if self._steps < 0:
            raise _StepLimitExceeded

    def _take(self, length: int) -> None:
        self._counts[length] -= 1
        if not self._counts[length]:
            self._present ^= 1 << length

    def _put_back(self, lengths: Sequence[int]) -> None:
        for length in lengths:
            self._counts[length] += 1
            self._present |= 1 << length
