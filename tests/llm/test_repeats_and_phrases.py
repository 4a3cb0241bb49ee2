"""Copies, periodic runs and phrases against plain readings of their rules, over texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starsales.llm import phrases
from starsales.llm.exact_copies import exact_copies
from starsales.llm.periodic_runs import periodic_runs, run_digests
from starsales.llm.word_keys import hash_words, slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "one", "Ünï code ÄÖ", "x" * 70_000, "a a a a a a a a a a a a a a"]


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_word_keys_tell_words_texts_and_pieces_apart():
    texts = ["one two, two\tone", "", "é two", "w" * 3000 + " é"]
    words = hash_words([t.encode() for t in texts], b" \t", b",\n")
    found = [words.data[a:b].decode() for a, b in zip(words.start, words.end)]
    assert found == ["one", "two", "two", "one", "é", "two", "w" * 3000, "é"]
    assert words.text.tolist() == [0, 0, 0, 0, 2, 2, 3, 3]
    assert (words.piece[1:] == words.piece[:-1]).tolist() == [True, False, True, False, True, False, True]
    assert len({key: word for key, word in zip(words.key.tolist(), found)}) == len(set(found))
    assert slices(np.array([5, 5, 50, 1, 1]), 10) == [(0, 1), (1, 2), (2, 5)] and slices(np.array([], int), 10) == []


def test_copies_equal_a_grouping_by_text(spark):
    draw = random.Random(4)
    long = "same beginning " * 10
    pool = [*ODD_TEXTS, *[long + draw.choice("abcAB") + draw.choice("xyzXYZ") for _ in range(20)], "Same", "sAME", "ÄB", "äB"]
    docs = [(i, draw.choice(pool), "clash") for i in range(400)] + [(7, "twice", ""), (7, "twice", ""), (None, "twice", ""), (None, "no id", "")]
    df = spark.createDataFrame(docs, "doc_id long, text string, shared string").repartition(5)
    groups = {}
    for doc_id, text, _ in docs:
        groups.setdefault(lower(text), []).append(doc_id)
    for hash_all in (True, False):
        rows = exact_copies(df, hash_all).collect()
        assert len(rows) == len(docs)
        digests = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
        alone = [r for r in rows if r.text_sha256 is None]
        assert bool(alone) == (not hash_all)
        assert all(len(groups[lower(docs[r.doc_id][1] if r.doc_id is not None else "no id")]) == 1 for r in alone)
        for digest, ids in digests.items():
            own = [r for r in rows if r.text_sha256 == digest]
            if own:
                keep = max((i for i in ids if i is not None), default=None)
                assert sorted(map(str, (r.doc_id for r in own))) == sorted(map(str, ids))
                assert {(r.keep_id, r.group_size) for r in own} == {(keep, len(ids))}
                assert [r.doc_id for r in own if r.kept] == [keep]
    assert exact_copies(df.limit(0)).count() == 0


def plain_runs(words):
    """Every run as ``(start, period, length)``, by comparing all pairs of words."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start >= q and i - start + q >= 12:
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((s, q, length) for (s, length), q in found.items())


def repeating_texts():
    draw = random.Random(9)
    texts = []
    for i in range(160):
        words = []
        while len(words) < draw.choice([15, 60, 300]):
            block = [draw.choice("abc" if i % 2 else "abcdefghijklmnop") for _ in range(draw.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 40, 64]))]
            words += (block * draw.randint(1, 6))[: draw.randint(1, 10 * len(block))]
        texts.append(draw.choice([" ", "\n", " \t"]).join(words))
    return texts


def test_runs_equal_a_comparison_of_all_words(spark):
    texts = [*ODD_TEXTS, *repeating_texts(), " ".join(map(str, [*range(700)] * 3)), "line of words " * 3000]
    docs = [*enumerate(texts), (None, texts[20]), (20, texts[20])]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("row", F.lit("clash"))
    found = periodic_runs(df)
    want, digests = [], []
    for doc_id, text in docs:
        words = WORD.findall(text or "")
        runs = plain_runs(words) if len(words) < 9000 else [(0, 3, len(words))]
        kept = [True] * len(words)
        for start, period, length in runs:
            kept[start + period : start + length] = [False] * (length - period)
        left = " ".join(w for w, k in zip(words, kept) if k)
        want.append((doc_id, len(words), runs, left))
        longest = max(runs, key=lambda r: (r[2], -r[0], -r[1]), default=None)
        first = (longest[0], longest[2], longest[1], 1000 * longest[2] // longest[1]) if longest else (None,) * 4
        lines = "".join(f"{s},{length},{q}\n" for s, q, length in runs)
        digests.append((doc_id, len(runs), *first, *(hashlib.sha256(t.encode()).hexdigest() for t in (lines, left))))
    got = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sorted(map(tuple, run_digests(found).collect()), key=repr) == sorted(digests, key=repr)
    assert periodic_runs(df.limit(0)).count() == 0


def plain_phrases(docs, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = {}
    for (lang, *words), a in counts.items():
        if len(words) == 1 or a < least:
            continue
        around = [n for (other, *w), n in counts.items() if other == lang and len(w) == 3 and n >= least and len(words) == 2 and words in (w[:2], w[1:])]
        if any(100 * n >= 50 * a for n in around):
            continue
        cuts = [(10**6 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    return sorted(
        (lang, i, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, rows in out.items()
        for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)
    )


def made_up_prose(seed, n):
    draw = random.Random(seed)
    vocabulary = ["of", "the", "New", "york", "été", "Ärger", *[f"w{i}" for i in range(40)]]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = []
    for _ in range(n):
        words = draw.choices(vocabulary, weights, k=draw.randint(0, 60))
        texts.append("".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for w in words))
    return texts


def test_phrases_equal_a_count_of_all_phrases(spark):
    draw = random.Random(5)
    docs = [(text, draw.choice(["en", "de", None, "und"])) for text in [*ODD_TEXTS, *made_up_prose(1, 300)]]
    df = spark.createDataFrame([(*d, i, 0) for i, d in enumerate(docs)], "text string, lang string, key long, n long").repartition(3)
    want = plain_phrases(docs, 5, 40)
    assert len(want) > 100
    assert sorted(map(tuple, phrases.collocations(df, least=5, top=40).collect())) == want
    assert phrases.collocations(df.limit(0)).count() == 0


def test_tiles_and_sorting_count_alike(monkeypatch):
    monkeypatch.setattr(phrases, "TILE", 4)
    monkeypatch.setattr(phrases, "RANKED", 16)
    draw = np.random.default_rng(3)
    left, right = (np.minimum(draw.geometric(0.2, 5000), 30).astype(np.uint64) << np.uint64(58) for _ in "ab")
    ranks = phrases.Ranks([int(k) for k in (np.arange(1, 12, dtype=np.uint64) << np.uint64(58)).view(np.int64)])
    parts = list(phrases.tiled_counts(left, right, ranks, ranks))
    assert len(parts) > 3
    got = Counter()
    for a, b, n in parts:
        for row in zip(a.tolist(), b.tolist(), n.tolist()):
            got[row[:2]] += row[2]
    assert got == Counter(zip(left.tolist(), right.tolist()))
