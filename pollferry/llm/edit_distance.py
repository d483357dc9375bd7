"""Bit-parallel edit distance. Each dynamic programming column is stored as two bit vectors of +1 and -1 deltas."""

_ANCHOR_LENGTH = 12


def within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most ``limit``.

    An alignment must reach the final diagonal within the limit, so it stays in a band of ``limit + 1`` diagonals. Only
    that band is computed, shifting down one row per column (Hyyrö, Nordic Journal of Computing 2003).
    """
    shorter, longer = sorted(_strip_common_affixes(left, right), key=len)
    distance = len(longer) - len(shorter)
    if distance > limit:
        return False
    if _anchored_edit_bound(shorter, longer, limit) <= limit:
        return True
    margin = (limit - distance) // 2
    lookahead = distance + margin
    last_row = 1 << (margin + lookahead)
    last_diagonal = 1 << lookahead
    band_mask = 2 * last_row - 1
    # Bit b of column j represents row j - margin + b. Rows above the first mirror those below it and never match.
    vert_neg = (1 << margin) - 1
    vert_pos = band_mask ^ vert_neg
    # Maps each character to its row bitmask and column index as of the last time it entered the band.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-lookahead, len(shorter)):
        next_char = longer[column + lookahead : column + lookahead + 1]
        row_mask, last_seen = char_masks.get(next_char, (0, column))
        char_masks[next_char] = (row_mask >> (column - last_seen) | last_row, column)
        if column < 0:
            continue
        row_mask, last_seen = char_masks.get(shorter[column], (0, column))
        match_mask = row_mask >> (column - last_seen)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        if not diag_zero & last_diagonal:
            distance += 1
            if distance > limit:
                return False
        horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        diag_zero >>= 1
        vert_neg = diag_zero & horiz_pos
        vert_pos = horiz_neg | band_mask ^ (diag_zero | horiz_pos)
    return True


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from a non-empty ``pattern`` to any substring of ``text`` (Myers, JACM 1999)."""
    if pattern in text:
        return 0
    char_masks: dict[str, int] = {}
    for row, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_mask = char_masks.get(char, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row:
            distance += 1
        elif horiz_neg & last_row:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_neg = horiz_pos & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos | diag_zero)) & full_mask
    return min_distance


def _anchored_edit_bound(left: str, right: str, limit: int) -> int:
    """Return an upper bound on the edit distance, or stop early with a value above ``limit``. Fast for sparse edits.

    The texts are split at shared substrings (anchors), and each segment between anchors counts as fully replaced.
    """
    edits, segments = 0, [(left, right)]
    while segments and edits <= limit:
        left, right = segments.pop()
        max_start = len(left) - _ANCHOR_LENGTH
        for pos in (
            (max_start // 2, max_start // 4, max_start - max_start // 4)
            if max_start >= 0
            else ()
        ):
            match_pos = right.find(
                left[pos : pos + _ANCHOR_LENGTH],
                max(pos - limit, 0),
                pos + limit + _ANCHOR_LENGTH,
            )
            if match_pos >= 0:
                segments += [
                    _strip_common_affixes(left[:pos], right[:match_pos]),
                    _strip_common_affixes(left[pos:], right[match_pos:]),
                ]
                break
        else:
            edits += max(len(left), len(right))
    return edits


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    prefix_length = _common_prefix_length(left, right)
    left = left[prefix_length:]
    right = right[prefix_length:]
    suffix_length = _common_prefix_length(left[::-1], right[::-1])
    return left[: len(left) - suffix_length], right[: len(right) - suffix_length]


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low
