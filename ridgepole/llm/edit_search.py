"""Approximate matching of word sequences, allowing a bounded number of insertions, deletions and substitutions."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, count, pairwise
from typing import NamedTuple


class FuzzyMatch(NamedTuple):
    """A match covering the word range [`start`, `end`) at edit distance `edits` from a pattern."""

    edits: int
    end: int
    start: int


def best_ending(pattern: Sequence[str], words: Iterable[str]) -> tuple[int, int]:
    """Return the minimum edit distance from the pattern to any span of words, and the end of the first such span.

    See Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming" (1999). Each
    column of the distance matrix is stored as two bit vectors marking its positive and negative vertical deltas.
    """
    word_masks: dict[str, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class SegmentIndex:
    """An inverted index that splits each pattern with an edit budget of k into k + 1 segments.

    An edit affects at most one segment, so any match within the budget contains at least one segment unchanged. Only
    the windows around these segment hits are verified. Each budget must be less than its pattern's length.

    A segment may be a common phrase shared by many patterns and texts. Each pattern word missing from the text costs
    an edit, so counting missing words prunes most of these hits at a fraction of the cost of verifying them.
    """

    def __init__(self, patterns: Sequence[Sequence[str]], budgets: Sequence[int]):
        self._patterns, self._budgets = patterns, budgets
        self._pieces: dict[tuple[str, ...], list[tuple[int, int]]] = {}
        for pattern_id, (pattern, budget) in enumerate(zip(patterns, budgets)):
            for start, end in pairwise(
                len(pattern) * i // (budget + 1) for i in range(budget + 2)
            ):
                self._pieces.setdefault(tuple(pattern[start:end]), []).append(
                    (pattern_id, start)
                )
        self._widths = sorted({len(segment) for segment in self._pieces})

    def search(self, words: Sequence[str]) -> dict[int, FuzzyMatch]:
        """Return each pattern's best match within budget, keyed by pattern index. Ties go to the earliest end."""
        matches = {}
        for pattern_id, starts in self._origins(words):
            pattern = self._patterns[pattern_id]
            budget = self._budgets[pattern_id]
            edits, end = min(
                self._verified(pattern_id, starts, words), default=(len(pattern), 0)
            )
            if edits <= budget:
                window = words[max(end - len(pattern) - edits, 0) : end]
                matches[pattern_id] = FuzzyMatch(
                    edits, end, end - best_ending(pattern[::-1], reversed(window))[1]
                )
        return matches

    def _origins(self, words: Sequence[str]) -> Iterator[tuple[int, list[int]]]:
        """Yield each candidate pattern's index and start positions, assuming no edits before the segment hit.

        Positions are stored once per segment, so memory does not scale with hits times the patterns sharing them.
        """
        segment_positions = defaultdict(list)
        hits = defaultdict(list)
        for width in self._widths:
            windows = zip(*(words[shift:] for shift in range(width)))
            for pos in compress(count(), map(self._pieces.__contains__, windows)):
                segment_positions[tuple(words[pos : pos + width])].append(pos)
        for segment, positions in segment_positions.items():
            for pattern_id, offset in self._pieces[segment]:
                hits[pattern_id].append((offset, positions))
        vocabulary = set(words) if hits else set()
        for pattern_id in sorted(hits):
            if self._is_possible(pattern_id, vocabulary):
                yield pattern_id, sorted(
                    {
                        pos - offset
                        for offset, positions in hits[pattern_id]
                        for pos in positions
                    }
                )

    def _is_possible(self, pattern_id: int, vocabulary: set[str]) -> bool:
        pattern = self._patterns[pattern_id]
        return (
            len(pattern) - sum(map(vocabulary.__contains__, pattern))
            <= self._budgets[pattern_id]
        )

    def _verified(
        self, pattern_id: int, starts: list[int], words: Sequence[str]
    ) -> Iterator[tuple[int, int]]:
        """Yield the best (edits, end) per candidate window. Overlapping windows are merged to avoid rescanning."""
        pattern = self._patterns[pattern_id]
        budget = self._budgets[pattern_id]
        windows: list[list[int]] = []
        for candidate_start in starts:
            start = max(candidate_start - budget, 0)
            end = candidate_start + len(pattern) + budget
            if windows and start <= windows[-1][1]:
                windows[-1][1] = end
            else:
                windows.append([start, end])
        for start, end in windows:
            if self._is_possible(pattern_id, set(window := words[start:end])):
                edits, length = best_ending(pattern, window)
                yield edits, start + length
