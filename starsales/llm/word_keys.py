"""64-bit keys of every word of a block of texts, made by array arithmetic instead of word by word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLANK, BREAK = 1, 2
HASHED_AT_ONCE = 1 << 20
_draw = np.random.default_rng(7)
BYTE_VALUES = _draw.integers(1, 1 << 63, 256, np.uint64)
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


class Words(NamedTuple):
    """Words in text order: key, byte range in ``data``, and the text and piece each lies in."""

    data: bytes
    key: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    piece: np.ndarray


def mixed(keys: np.ndarray) -> np.ndarray:
    """Keys whose high bits depend on all bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(29))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One key for each pair of neighbours."""
    return mixed(left * np.uint64(FACTOR) + right)


def _powers(factor: int, n: int) -> np.ndarray:
    row = np.full(n, factor, np.uint64)
    row[:1] = 1
    return np.multiply.accumulate(row)


def _keys(values: np.ndarray, start: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """A polynomial over each word's bytes. ``values`` are the bytes, separators count nothing."""
    table = np.where(kinds == 0, BYTE_VALUES, np.uint64(0))
    out = np.empty(len(start), np.uint64)
    bounds = [*start.tolist(), len(values)]
    up = down = np.empty(0, np.uint64)
    first = 0
    while first < len(start):
        last = max(int(np.searchsorted(start, bounds[first] + HASHED_AT_ONCE)), first + 1)
        part = values[bounds[first] : bounds[last]]
        if len(up) < len(part):
            up, down = _powers(FACTOR, len(part)), _powers(INVERSE, len(part))
        places = start[first:last] - bounds[first]
        out[first:last] = np.add.reduceat(table[part] * up[: len(part)], places) * down[places]
        first = last
    return mixed(out)


def hash_words(texts: list[bytes], blanks: bytes, breaks: bytes = b"") -> Words:
    """The words of UTF-8 ``texts``, separated by ``blanks`` and ``breaks`` (ASCII, one of them the line feed).

    Words of one piece have no byte of ``breaks`` between them. Equal words have equal keys; two different
    ones share a key with a chance near 2**-60.
    """
    data = b"\n".join(texts)
    kinds = np.zeros(256, np.uint8)
    kinds[list(blanks)], kinds[list(breaks)] = BLANK, BREAK
    values = np.frombuffer(data, np.uint8)
    kind = kinds[values]
    edges = np.flatnonzero(np.diff((kind == 0).view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    start, end = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return Words(
        data,
        _keys(values, start, kinds),
        start,
        end,
        np.searchsorted(text_ends, start, "right"),
        np.searchsorted(np.flatnonzero(kind == BREAK), start),
    )


def slices(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Ranges of neighbouring items of about ``most`` in all; a larger item has a range of its own."""
    steps = np.cumsum(sizes) // most
    cuts = np.flatnonzero(np.diff(steps)) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)])) if len(sizes) else []
