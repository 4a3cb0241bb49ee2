"""Token ids of texts under a word-level BPE file, one word at a time.

The tokenizer drops white space and never merges across it, so a text's ids are
the ids of its space-separated words in order. Each distinct word is encoded once
per worker and then looked up.

Most words are plain letters with trailing punctuation. Their merges run in
tiktoken, several times faster than the tokenizer's own loop. It works on bytes
without a word-end mark, so the last letter, lower case by then, is upper-cased to
carry the mark. Every token has one merge that makes it and ids follow merge order, so
both loops choose the same merges.
"""

from __future__ import annotations

import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from starsales.llm.word_cache import WordCache

WORD_END = "</w>"
# Lower-case letters of one or two UTF-8 bytes that end in a-z, then any punctuation.
PLAIN = re.compile(r"([a-zß-öø-ÿ]*[a-z])([.,;:!?|#*$%&]*)")


def _byte_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTokens:
    """Encodes texts to little-endian 32-bit token ids; remembers words between calls."""

    def __init__(self, tokenizer_file: str):
        self.exact = Tokenizer.from_file(tokenizer_file)
        self.words, self.tails = WordCache(), WordCache()
        self.merges, self.ends = self._merge_table()

    def _merge_table(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        byte_of = _byte_characters()
        vocabulary = self.exact.get_vocab(with_added_tokens=False)
        ranks: dict[bytes, int] = {}
        for token, rank in vocabulary.items():
            ends = token.endswith(WORD_END) and token != WORD_END
            body = token.removesuffix(WORD_END) if ends else token
            if not all(c in byte_of for c in body):
                continue
            raw = bytes(byte_of[c] for c in body)
            if re.search(rb"[A-Z]", raw) or ends and not raw[-1:].islower():
                continue
            ranks[raw[:-1] + raw[-1:].upper() if ends else raw] = rank
        free = max(vocabulary.values()) + 1
        for b in range(256):
            ranks.setdefault(bytes([b]), free + b)
        ends = np.zeros(free + 256, bool)
        ends[[rank for raw, rank in ranks.items() if raw[-1:].isupper()]] = True
        return tiktoken.Encoding("words", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={}), ends

    def _exactly(self, texts: list[str]) -> list[bytes]:
        encoded = self.exact.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _learn(self, words: list[str]) -> None:
        plain, other = [], []
        for word in words:
            match = PLAIN.fullmatch(word.lower())
            if match:
                plain.append((word, match[1], match[2]))
            else:
                other.append(word)
        self.words.update(zip(other, self._exactly(other)))
        tails = self.tails.missing({tail for *_, tail in plain})
        self.tails.update(zip(tails, self._exactly(tails)))
        if plain:
            marked = " ".join([stem[:-1] + stem[-1].upper() for _, stem, _ in plain])
            ids = np.array(self.merges.encode_ordinary(marked), "<u4")
            stops = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            raw = ids.tobytes()
            for (word, _, tail), start, stop in zip(plain, [0, *stops], stops):
                self.words[word] = raw[start:stop] + self.tails[tail]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = self.words.missing(set().union(*split))
        if new:
            self._learn(new)
        known = self.words
        return [b"".join(map(known.__getitem__, words)) for words in split]
