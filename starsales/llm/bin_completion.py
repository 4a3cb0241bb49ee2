"""Bin packing by bin completion over a histogram of item lengths.

Equal lengths are interchangeable, so a packing is a list of fillings (how many
items of each length share a bin) with the number of bins filled that way. The
search's cost depends on the number of distinct lengths, at most the capacity, and
not on the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator

Filling = tuple[tuple[int, int], ...]  # (length, items of it in the bin), longest first
Packing = list[tuple[Filling, int]]  # and the number of bins with that filling


def best_fit(counts: dict[int, int], capacity: int) -> Packing:
    """Best-fit decreasing: each item goes to the fullest bin that still takes it."""
    open_bins: dict[int, Packing] = {}
    done: Packing = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_bins if r >= length), default=None)
            filling, bins = open_bins[room].pop() if room is not None else ((), left)
            if room is not None and not open_bins[room]:
                del open_bins[room]
            room = capacity if room is None else room
            each = min(room // length, left)
            full = min(bins, left // each)
            left -= full * each
            if filling and full < bins:
                open_bins.setdefault(room, []).append((filling, bins - full))
            rest = room - each * length
            target = open_bins.setdefault(rest, []) if rest else done
            target.append((filling + ((length, each),), full))
    return done + [x for group in open_bins.values() for x in group]


def completions(counts: dict[int, int], capacity: int, most_waste: int) -> Iterator[Filling]:
    """Undominated fillings around the longest item left, least waste first.

    A filling is dominated when an item left outside could take the place of some of
    its items, or of none, and the bin would be at least as full.
    """
    longest = max(length for length, n in counts.items() if n)
    room = capacity - longest
    lengths = [x for x in sorted(counts, reverse=True) if x <= room and counts[x] - (x == longest)]
    limits = [counts[x] - (x == longest) for x in lengths]
    fits = (2 << room) - 1
    sums = [1]  # bit s of sums[i]: lengths[i:] can add up to s
    for length, limit in zip(reversed(lengths), reversed(limits)):
        reach, take, step = sums[-1], min(limit, room // length), 1
        while take:
            part = min(step, take)
            reach |= reach << part * length & fits
            take, step = take - part, step * 2
        sums.append(reach)
    sums.reverse()

    def fill(i: int, total: int) -> Iterator[Filling]:
        if not total:
            yield ()
            return
        for j in range(i, len(lengths)):
            for n in range(min(limits[j], total // lengths[j]), 0, -1):
                if sums[j + 1] >> total - n * lengths[j] & 1:
                    for rest in fill(j + 1, total - n * lengths[j]):
                        yield ((lengths[j], n), *rest)

    for waste in range(min(most_waste, room) + 1):
        if sums[0] >> room - waste & 1:
            for rest in fill(0, room - waste):
                if not waste or not _dominated(rest, waste, lengths, limits):
                    if rest and rest[0][0] == longest:
                        rest = ((longest, rest[0][1] + 1), *rest[1:])
                    else:
                        rest = ((longest, 1), *rest)
                    yield rest


def _dominated(filling: Filling, waste: int, lengths: list[int], limits: list[int]) -> bool:
    parts, used = 1, dict(filling)
    for length, n in filling:
        for _ in range(n):
            parts |= parts << length
    for length, limit in zip(lengths, limits):
        if limit > used.get(length, 0) and parts >> max(0, length - waste) & ((1 << min(waste, length)) - 1):
            return True  # some items, together shorter by at most the waste, give way to one outside
    return False


def pack_lengths(counts: dict[int, int], capacity: int, max_nodes: int = 6000) -> Packing:
    """The fewest bins found for ``counts`` items of each length.

    Depth-first branch and bound. The incumbent starts as the best-fit packing; a
    branch ends when its waste so far rules out beating the incumbent. The result is
    optimal when the search finishes or meets the lower bound; ``max_nodes`` limits
    the search, never the items packed.
    """
    left = {length: n for length, n in counts.items() if n}
    if not left:
        return []
    total = sum(length * n for length, n in left.items())
    floor = max(-(-total // capacity), sum(n for length, n in left.items() if 2 * length > capacity))
    best = best_fit(left, capacity)
    fewest = sum(bins for _, bins in best)
    path: Packing = []
    waste = nodes = 0

    def choices() -> Iterator[tuple[Filling, int]]:
        seen = None
        spare = (fewest - 1) * capacity - total - waste
        for filling in _first_then_all(left, capacity, spare):
            if filling != seen:
                seen = seen or filling
                bins = min(left[length] // n for length, n in filling)
                yield filling, bins
                if bins > 1:
                    yield filling, 1

    levels = [choices()]
    while levels and nodes < max_nodes and fewest > floor:
        step = next(levels[-1], None)
        if step is None:
            levels.pop()
        else:
            filling, bins = step
            lost = bins * (capacity - sum(length * n for length, n in filling))
            if waste + lost > (fewest - 1) * capacity - total:
                continue
            nodes += 1
            path.append(step)
            waste += lost
            for length, n in filling:
                left[length] -= n * bins
            if any(left.values()):
                levels.append(choices())
                continue
            best, fewest = list(path), sum(n for _, n in path)
        if path:
            filling, bins = path.pop()
            waste -= bins * (capacity - sum(length * n for length, n in filling))
            for length, n in filling:
                left[length] += n * bins
    return best


def _first_then_all(left: dict[int, int], capacity: int, spare: int) -> Iterator[Filling]:
    """The first completion alone, so that a long descent holds no search tables; then all of them."""
    counts = dict(left)
    first = next(completions(counts, capacity, spare), None)
    if first:
        yield first
        yield from completions(counts, capacity, spare)
