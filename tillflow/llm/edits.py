"""Edit distance of two texts, with all cells of a column worked out at once."""

from __future__ import annotations

import os


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` characters have to be inserted, removed or replaced to turn ``a`` into ``b``.

    The differences between neighbouring cells of the distance table are +1, 0
    or -1. Two long integers hold them for a whole column, so that each character of
    the shorter text costs a few operations on integers (Myers' bit-vector method).
    """
    if abs(len(a) - len(b)) > most:
        return False
    same = len(os.path.commonprefix([a, b]))
    a, b = a[same:], b[same:]
    same = len(os.path.commonprefix([a[::-1], b[::-1]]))
    a, b = sorted((a[: len(a) - same], b[: len(b) - same]), key=len)
    if len(b) <= most:
        return True
    places: dict[str, int] = {}
    for i, character in enumerate(b):
        places[character] = places.get(character, 0) | 1 << i
    everywhere, last = (1 << len(b)) - 1, 1 << (len(b) - 1)
    more, less, distance = everywhere, 0, len(b)
    for left, character in zip(range(len(a) - 1, -1, -1), a):
        equal = places.get(character, 0)
        down = (((equal & more) + more) ^ more) | equal
        right_more = less | (everywhere & ~(down | more))
        right_less = more & down
        if right_more & last:
            distance += 1
            if distance - left > most:  # each character left can win back one edit
                return False
        elif right_less & last:
            distance -= 1
        right_more = right_more << 1 | 1
        across = equal | less
        more = everywhere & (right_less << 1 | ~(across | right_more))
        less = everywhere & right_more & across
    return distance <= most
