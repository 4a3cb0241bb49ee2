"""A worker keeps the word tables of one reader at a time."""

from __future__ import annotations

from starsales.llm.decontamination import Windows
from starsales.llm.word_cache import WordCache, kept_reader


def test_another_reader_replaces_the_kept_one():
    first = kept_reader(Windows)
    assert kept_reader(Windows) is first
    kept_reader(WordCache)
    assert kept_reader(Windows) is not first
