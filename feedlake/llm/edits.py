"""Bit-parallel edit distances for verifying candidates."""

from __future__ import annotations


def within(a: str, b: str, limit: int) -> bool:
    """Whether at most ``limit`` insertions, deletions and substitutions turn
    ``a`` into ``b``.

    Only the band of cells up to ``limit`` off the diagonal is computed. For
    each number of errors a word of 2 * limit + 1 bits tells which diagonals
    of the band are reachable; one step handles one character of ``a``."""
    if abs(len(a) - len(b)) > limit:
        return False
    places: dict[str, int] = {}
    for j, c in enumerate(b):
        places[c] = places.get(c, 0) | 1 << j + limit
    band = (1 << 2 * limit + 1) - 1
    # Bit d stands for column i + d - limit. Columns left of the text's start
    # are out of reach, those right of it cost one insertion each.
    reach = [((1 << e + 1) - 1) << limit for e in range(limit + 1)]
    for i, c in enumerate(a):
        same = places.get(c, 0) >> i & band
        before = reach
        reach = [before[0] & same]
        for e in range(1, limit + 1):
            reach.append((before[e] & same | before[e - 1] | before[e - 1] >> 1 | reach[e - 1] << 1) & band)
        if not reach[limit]:
            return False
    return bool(reach[limit] >> len(b) - len(a) + limit & 1)


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``pattern`` and any part of ``text``,
    and where the first such part ends."""
    size, full = len(pattern), (1 << len(pattern)) - 1
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    more, less, distance, top = full, 0, size, 1 << size - 1
    best, end = size, 0
    for j, c in enumerate(text, 1):
        same = places.get(c, 0)
        across = ((same & more) + more ^ more) | same | less
        up = less | ~(across | more) & full
        down = more & across
        distance += bool(up & top) - bool(down & top)
        up = up << 1 & full
        more = down << 1 & full | ~(across | up) & full
        less = up & across
        if distance < best:
            best, end = distance, j
    return best, end


def banded_match(pattern: str, text: str, low: int, width: int, limit: int, start: int | None = None) -> tuple[int, int] | None:
    """The least number of edits, up to ``limit``, between ``pattern`` and a
    part of ``text``, and where the first such part ends; None if there is none.

    Only cells are computed whose place in the text less that in the pattern is
    one of the ``width`` numbers from ``low`` on. The part begins at ``start``,
    or anywhere if that is None."""
    band = (1 << width) - 1
    places: dict[str, int] = {}
    first = max(0, low)
    for j, c in enumerate(text[first:max(0, low + width + len(pattern))], first - low):
        places[c] = places.get(c, 0) | 1 << j
    # Most matches have few edits: look for those before allowing them all.
    for most in sorted({min(2, limit), limit}):
        reach = [band if start is None else 1 << start - low]
        for e in range(most):
            reach.append((reach[e] | reach[e] << 1) & band)
        for i, c in enumerate(pattern):
            same = places.get(c, 0) >> i & band
            before = reach
            reach = [before[0] & same]
            for e in range(1, most + 1):
                reach.append((before[e] & same | before[e - 1] | before[e - 1] >> 1 | reach[e - 1] << 1) & band)
            if not reach[most]:
                break
        for e, ends in enumerate(reach):
            if ends:
                return e, min(len(text), len(pattern) + low + (ends & -ends).bit_length() - 1)
    return None


def match_start(pattern: str, text: str, end: int, edits: int) -> int:
    """Where the shortest part of ``text`` starts that ends at ``end`` and is
    ``edits`` edits away from ``pattern``, the least number for that end."""
    before = text[max(0, end - len(pattern) - edits):end][::-1]
    found = banded_match(pattern[::-1], before, -edits, 2 * edits + 1, edits, 0)
    return end - (found[1] if found else len(pattern))
