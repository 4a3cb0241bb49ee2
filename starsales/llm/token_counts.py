"""Token counts under a unigram vocabulary, without making the tokens."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.llm.word_cache import WordCache

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """The vocabulary's ordinary pieces with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not special(i)]


class PieceCounter:
    """Counts the pieces of the best segmentation of each word.

    A word with all space marks before it is segmented by itself, since no piece holds a mark or line
    break behind other characters; pieces that do are left out. Characters without a piece count one for each of their bytes.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        self.matches = ahocorasick.Automaton()
        self.single = set()
        for piece, score in pieces:
            if SPACE not in piece.lstrip(SPACE) and (piece == "\n" or "\n" not in piece):
                self.matches.add_word(piece, (len(piece), score))
                if len(piece) == 1:
                    self.single.add(piece)
        self.matches.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.words = WordCache()

    def count_word(self, word: str) -> int:
        """Viterbi over all matches, keeping only the best score and its number of pieces.

        Among equal scores the piece that starts first wins: matches that end together come longest
        first, and a later one must be better. An unknown character comes last.
        """
        scores, counts = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        found = self.matches.iter(word)
        end, match = next(found, (-1, None))
        for at, character in enumerate(word):
            best = None
            while match and end == at:
                length, score = match
                score += scores[at + 1 - length]
                if best is None or score > best:
                    best, pieces = score, counts[at + 1 - length] + 1
                end, match = next(found, (-1, None))
            if character not in self.single and (best is None or self.unknown + scores[at] > best):
                best, pieces = self.unknown + scores[at], counts[at] + len(character.encode())
            scores[at + 1], counts[at + 1] = best, pieces
        return counts[-1]

    def count(self, text: str) -> int:
        spaced = text if text.startswith(" ") else " " + text
        marked = spaced.replace(" ", " " + SPACE).replace(SPACE + " ", SPACE)  # cut before each run of spaces
        words = marked.replace("\n", " \n ").split(" ")
        known = self.words
        known.update([(word, self.count_word(word)) for word in known.missing(set(words))])
        return sum(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def _counter(model_file: str) -> PieceCounter:
    return PieceCounter(read_pieces(model_file))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens``, the pieces that a unigram tokenizer with this vocabulary makes of each text.

    A text that starts without a space is given one, as the tokenizer does; a null or empty text has no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            counts = [_counter(model_file).count(text) if text else 0 for text in texts]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], names=["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_tokens long")
