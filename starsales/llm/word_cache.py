"""What is known of each word, remembered between texts within a bound."""

from __future__ import annotations

from functools import lru_cache


class WordCache(dict):
    """A table by word that takes about ``most_bytes``.

    When new words would overfill it, all others but those of the texts at hand go, so frequent words stay. Words count by
    their length, since in text without spaces a whole sentence is one.
    """

    # What an entry takes besides its characters, and what a character takes with what is known of it.
    BYTES_A_WORD, BYTES_A_CHARACTER = 150, 16

    def __init__(self, most_bytes: int = 200_000_000):
        super().__init__()
        self.most_bytes = most_bytes
        self.used = 0

    def _size(self, words: list[str] | set[str]) -> int:
        return self.BYTES_A_WORD * len(words) + self.BYTES_A_CHARACTER * sum(map(len, words))

    def missing(self, present: set[str]) -> list[str]:
        """Those of the words at hand that are not in the table, for the caller to add."""
        new = [word for word in present if word not in self]
        self.used += self._size(new)
        if self.used > self.most_bytes:
            kept = {word: self[word] for word in present if word in self}
            self.clear()
            self.update(kept)
            self.used = self._size(present)
        return new


@lru_cache(maxsize=1)
def kept_reader(kind: type, *args):
    """``kind(*args)``, whose word tables a worker keeps from one task to the next.

    Only one reader is kept: a worker that goes on to another operator drops the tables of the one before.
    """
    return kind(*args)
