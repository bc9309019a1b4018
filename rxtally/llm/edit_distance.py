"""Exact edit distance between a pattern and its closest substring in a text."""

import numpy as np

_PIECE_LENGTH = 4


def find_closest_substring(
    pattern: str, text: str, max_edits: int
) -> tuple[int, int, int] | None:
    """Return (edit distance, start, end) of the first best match in ``text``, or None if it exceeds ``max_edits``."""
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    # Cheap prefilter: each non-overlapping pattern n-gram missing from the text costs at least one edit.
    ngrams = (
        pattern[pos : pos + _PIECE_LENGTH]
        for pos in range(0, len(pattern), _PIECE_LENGTH)
    )
    if sum(ngram not in text for ngram in ngrams) > max_edits:
        return None
    distance, end = _myers_search(pattern, text)
    if distance > max_edits:
        return None
    _, length = _myers_search(
        pattern[::-1], text[max(end - len(pattern) - distance, 0) : end][::-1]
    )
    return distance, end - length, end


def edit_distance_lower_bound(
    pattern: str, text: str, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a lower bound for each span of ``pattern`` by counting non-overlapping n-grams missing from ``text``."""
    missing_starts = []
    pos = int(starts.min())
    last_start = int(ends.max()) - _PIECE_LENGTH
    while pos <= last_start:
        if pattern[pos : pos + _PIECE_LENGTH] in text:
            pos += 1
        else:
            missing_starts.append(pos)
            pos += _PIECE_LENGTH
    missing_starts = np.array(missing_starts, np.int64)
    return np.maximum(
        missing_starts.searchsorted(ends - _PIECE_LENGTH, "right")
        - missing_starts.searchsorted(starts),
        0,
    )


def _myers_search(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance to any substring, and the end offset of the first such match.

    Uses Myers' (1999) bit-parallel algorithm, which stores a column of the edit matrix as two bit vectors of deltas.
    """
    char_masks = {}
    for i, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, char in enumerate(text, 1):
        match_mask = char_masks.get(char, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            best = min(best, (distance, end))
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return best
