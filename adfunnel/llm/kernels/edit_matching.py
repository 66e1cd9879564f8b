"""Approximate substring matching with a bounded edit distance.

If a pattern is split into k + 1 pieces, k edits leave at least one piece intact, so exact matches
of the pieces are the only candidates. Each candidate is verified on progressively longer spans of
the pattern around its piece (hierarchical verification, Navarro and Baeza-Yates, 1999). This
rejects false positives after a few characters: if a span matches with fewer edits than it has
pieces, so does one of its two halves.
"""

from collections import defaultdict
from typing import NamedTuple

import ahocorasick


class Stretch(NamedTuple):
    """A verification tree node: a span of pattern pieces, its edit budget and its parent span."""

    start: int
    end: int
    budget: int
    parent: "Stretch | None"


def build_character_masks(pattern: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in the pattern."""
    masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << position
    return masks


def substring_distance(masks: dict[str, int], start: int, end: int, text: str) -> int:
    """Return the minimum edit distance between a pattern slice and any substring of the text.

    Uses the bit-parallel algorithm of Myers (1999): two integers hold the positive and negative
    vertical deltas of the current column of the distance matrix.
    """
    min_distance = distance = end - start
    all_rows_mask = (1 << distance) - 1
    last_row_mask = 1 << distance - 1
    vert_pos, vert_neg = all_rows_mask, 0
    for character in text:
        match_mask = masks.get(character, 0) >> start & all_rows_mask | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_neg = horiz_pos << 1 & diag_zero & all_rows_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & all_rows_mask
    return min_distance


class FuzzyMatcher:
    """Matches non-empty patterns, each with its own edit budget (less than the pattern length)."""

    def __init__(self, patterns: list[str], budgets: list[int]):
        self.patterns = patterns
        self.masks = [build_character_masks(pattern) for pattern in patterns]
        pieces_by_text = defaultdict(list)
        for pattern_idx, (pattern, budget) in enumerate(
            zip(patterns, budgets, strict=True)
        ):
            boundaries = [len(pattern) * i // (budget + 1) for i in range(budget + 2)]
            for piece in _partition_pattern(boundaries, None):
                pieces_by_text[pattern[piece.start : piece.end]].append(
                    (pattern_idx, piece)
                )
        self.automaton = ahocorasick.Automaton()
        for piece_text, pieces in pieces_by_text.items():
            self.automaton.add_word(piece_text, pieces)
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Map the index of each pattern found in the text to its minimum edit distance."""
        matches: dict[int, int] = {}
        checked: set[tuple[int, int]] = set()
        for end_idx, pieces in self.automaton.iter(text) if self.patterns else ():
            for pattern_idx, piece in pieces:
                offset = end_idx + 1 - piece.end
                if matches.get(pattern_idx) == 0 or (pattern_idx, offset) in checked:
                    continue
                span, distance = piece, 0
                while span.parent and distance <= span.budget:
                    span = span.parent
                    distance = self._distance(pattern_idx, span, text, offset)
                if not span.parent:
                    checked.add((pattern_idx, offset))
                if distance <= span.budget:
                    matches[pattern_idx] = min(
                        distance, matches.get(pattern_idx, distance)
                    )
        return matches

    def _distance(self, pattern_idx: int, span: Stretch, text: str, offset: int) -> int:
        """Return the span's edit distance to nearby text, aligning the pattern at ``offset``."""
        start, end, budget, _ = span
        window = text[max(0, offset + start - budget) : offset + end + budget]
        if self.patterns[pattern_idx][start:end] in window:
            return 0
        return substring_distance(self.masks[pattern_idx], start, end, window)


def _partition_pattern(boundaries: list[int], parent: Stretch | None) -> list[Stretch]:
    span = Stretch(boundaries[0], boundaries[-1], len(boundaries) - 2, parent)
    if len(boundaries) == 2:
        return [span]
    middle = len(boundaries) // 2
    return _partition_pattern(boundaries[: middle + 1], span) + _partition_pattern(
        boundaries[middle:], span
    )
