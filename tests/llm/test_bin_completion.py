"""Packings against an exhaustive search over small made-up instances."""

import random
from collections import Counter

from starsales.llm.bin_completion import best_fit, pack_lengths


def fewest_bins(items, capacity):
    items, best = sorted(items, reverse=True), [len(items)]

    def place(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(items):
            best[0] = len(bins)
            return
        for room in sorted(set(b for b in bins if b >= items[i])):
            j = bins.index(room)
            place(i + 1, bins[:j] + [room - items[i]] + bins[j + 1 :])
        place(i + 1, [*bins, capacity - items[i]])

    place(0, [])
    return best[0]


def test_small_instances_are_packed_optimally():
    draw = random.Random(1)
    for _ in range(300):
        capacity = draw.randint(5, 60)
        items = [draw.randint(1, capacity) for _ in range(draw.randint(0, 10))]
        packing, placed = pack_lengths(Counter(items), capacity), Counter()
        for filling, bins in packing:
            assert sum(length * n for length, n in filling) <= capacity
            placed.update({length: n * bins for length, n in filling})
        assert placed == Counter(items)
        assert sum(bins for _, bins in packing) == fewest_bins(items, capacity)


def test_ten_billion_items_need_no_more_work_than_their_lengths():
    counts = {length: 10**10 // (length + 1) for length in range(1, 2049)}
    packing = pack_lengths(counts, 2048)
    used = sum(bins for _, bins in packing)
    assert used <= sum(bins for _, bins in best_fit(counts, 2048))
    assert used <= 1.001 * sum(length * n for length, n in counts.items()) / 2048
