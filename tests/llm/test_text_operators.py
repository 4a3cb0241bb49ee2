"""Text operators against plain readings of their rules, over small texts made up for the tests."""

import dataclasses
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import xxhash
from tokenizers import Tokenizer, models, pre_tokenizers

from corpus_pipeline import keep_one_of_each
from starsales.llm.decontamination import find_benchmark_leaks
from starsales.llm.packing import pack_documents
from starsales.llm.perspectives import rotate_perspectives
from starsales.llm.quality_classifier import classify_quality
from starsales.llm.quality_rules import judge_quality
from starsales.llm.repeated_strings import remove_repeats
from starsales.llm.secret_scan import RULES, redact_secrets, scan_versions, scan_with_stored_ledger
from starsales.llm.simhash import near_duplicates
from starsales.llm.text_statistics import count_text
from starsales.llm.token_counts import SPACE, count_tokens, read_pieces
from starsales.llm.url_trust import judge_urls

DOCS = "doc_id long, text string, doc string"
LABELS = "doc_id long, quality int, toxic int"
ODD = [(900, None, "x"), (901, "", "x"), (902, " \n\t ", None), (None, "no id here", "x"), (903, "same", "x"), (903, "same", "x")]


def texts(seed, n, letters="abcdé ", most=400):
    draw = random.Random(seed)
    return [(i, "".join(draw.choice(letters) for _ in range(draw.randint(0, most))), "x") for i in range(n)]


def test_packing_holds_every_token_once_without_gaps(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = [*texts(1, 80), *ODD, (904, "It's Ünïcode, 日本 x²!! <|endoftext|> é. WORD's end\tTab", "x"), (905, "long tail " * 900, "x")]
    rows = pack_documents(spark.createDataFrame(docs, DOCS), file, capacity=256).collect()
    exact, want = Tokenizer.from_file(file), []
    for doc_id, text, _ in docs:
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(doc_id, i // 256, i, len(ids[i : i + 256]), zlib.crc32(ids[i : i + 256].tobytes())) for i in range(0, len(ids), 256)]
    assert sorted((tuple(r)[:5] for r in rows), key=repr) == sorted(want, key=repr)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    # Even with no room lost it takes so many; test_bin_completion compares with the true optimum.
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1


def test_near_duplicates_equal_a_search_over_all_pairs(spark):
    draw = random.Random(2)
    base = [[draw.choice("one two three four five six seven".split()) + str(draw.randint(0, 40)) for _ in range(150)] for _ in range(12)]
    docs = []
    for i in range(150):
        words = list(base[i % 12])
        for _ in range(draw.randint(0, 6)):
            words[draw.randrange(150)] = "new" + str(i)
        docs.append((i, " ".join(words), "x"))
    docs += [(900, None, "x"), (901, "", "x"), (902, "Two words", "x"), (903, "two\nWORDS", "x")]

    def bits(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    made = {i: bits(text) for i, text, _ in docs}
    group = {i: i for i in made}
    for _ in made:
        group = {i: min(group[j] for j in made if (made[i] ^ made[j]).bit_count() <= 4) for i in made}
    got = near_duplicates(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted(map(tuple, got)) == sorted((i, f"{made[i]:016x}", group[i]) for i in made)
    assert near_duplicates(spark.createDataFrame(ODD, DOCS)).count() == len(ODD)


def test_one_row_of_each_group_stays_when_ids_repeat_or_are_missing(spark):
    a, b, c = ("".join(f"{word}{i} " for i in range(40)) for word in ("apple", "road", "sea"))
    docs = [(1, a, "x"), (1, a, "x"), (2, a, "x"), (None, a, "x"), (None, b, "x"), (None, b, "x"), (1, c, "x")]
    rows = keep_one_of_each(spark, spark.createDataFrame(docs, DOCS), "").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([(1, a, "x"), (None, b, "x"), (1, c, "x")], key=repr)


def test_repeats_equal_a_scan_over_all_strings(spark):
    draw = random.Random(3)
    shared = [t for _, t, _ in texts(4, 6)]
    docs = [(i, "".join(draw.choice([draw.choice(shared)[draw.randint(0, 50) :], t[: draw.randint(0, 150)]]) for _ in range(5)), "x") for i, t, _ in texts(5, 50)]
    docs += [(60, "x" * 400, "x"), (61, "ab" * 300, "x"), (62, None, "x"), (63, docs[5][1], "x"), (64, "", "x")]
    seen, want = set(), []
    for doc_id, text, _ in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(data[start : start + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((doc_id, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest(), kept))
    draw.shuffle(docs)
    assert sum(w[2] for w in want) > 1000
    assert sorted(map(tuple, remove_repeats(spark.createDataFrame(docs, DOCS)).collect())) == want
    # Batches of three rows cut the rows of most digits apart.
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        assert sorted(map(tuple, remove_repeats(spark.createDataFrame(docs, DOCS)).collect())) == want
    finally:
        spark.conf.set(size, usual)
    assert remove_repeats(spark.createDataFrame(ODD, DOCS)).count() == len(ODD)


def test_counts_follow_their_rules():
    # Words: a b c d e a b c d e f, so the first ten lie in a repeated window.
    assert count_text("a b c d e a b c d e f")[:5] == (11, 11, 0, 0, 10)
    assert count_text("x #\n\nx #\n x #")[:5] == (6, 6, 3, 1, 0)
    assert count_text(None)[:5] == (0,) * 5


def test_forest_rejects_symbols_and_keeps_labelled_good_texts(spark):
    good = [(i, " ".join(f"{w}{i % 7}" for w in "plain words that differ a bit from one text to another number".split()), "x") for i in range(300)]
    bad = [(1000 + i, " ".join(f"w{i}{j}###$$$%%%" for j in range(15)), "x") for i in range(6)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 300, 3)] + [(1000, 0, 0), (5, None, None)], LABELS)
    rows = {r.doc_id: r for r in judge_quality(spark.createDataFrame(good + bad + ODD[:4], DOCS), labels).collect()}
    assert all(rows[i].kept for i, *_ in good) and not any(rows[i].kept for i, *_ in bad)
    assert rows[900].base_failed and not rows[900].kept and rows[None].base_failed
    empty = spark.createDataFrame([], DOCS)
    assert judge_quality(empty, labels).count() == 0


def test_classifier_holds_on_unlabelled_rows(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.join(labels, "doc_id").select(docs.columns)
    held_out = "doc_id % 4 = 0"
    judged = classify_quality(docs, labels.where(f"not {held_out}")).where(held_out).join(labels, "doc_id")
    wrong = judged.groupBy((judged.quality == 0) | (judged.toxic == 1)).agg({"kept": "count"}).collect()
    kept = judged.where("kept").groupBy((judged.quality == 0) | (judged.toxic == 1)).count().collect()
    total, stay = dict(map(tuple, wrong)), dict(map(tuple, kept))
    assert stay[False] >= 0.98 * total[False]
    assert stay.get(True, 0) <= 0.1 * total[True]


def test_few_labels_in_a_large_corpus_still_protect_clean_texts(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    # Labels made up for the test: a few texts that look unfit are the only ones known to be clean.
    clean = [r.doc_id for r in labels.where("quality = 0 and toxic = 0").orderBy("doc_id").limit(4).collect()]
    judged = classify_quality(docs, spark.createDataFrame([(i, 1, 0) for i in clean], LABELS), train_rows=200)
    assert judged.where(judged.doc_id.isin(clean) & judged.kept).count() == len(clean) == 4


def test_all_documents_count_however_few_are_read_at_once(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    judged = classify_quality(docs, labels, train_rows=50).select("doc_id", "kept").join(labels, "doc_id").collect()
    clean = [r.kept for r in judged if r.quality == 1 and r.toxic == 0]
    toxic = [r.kept for r in judged if r.toxic == 1]
    assert clean.count(False) <= 0.003 * len(clean)
    assert toxic.count(True) <= 0.1 * len(toxic)


def test_classifier_takes_odd_rows_and_no_labels(spark):
    none = spark.createDataFrame([], LABELS)
    assert classify_quality(spark.createDataFrame(ODD, DOCS), none).count() == len(ODD)
    assert classify_quality(spark.createDataFrame([], DOCS), none).count() == 0


def test_leaks_are_found_as_written_and_with_other_values(spark):
    item = "A train leaves Boston at 7 and travels 120 km to Denver while Anna counts 14 birds on the way home to her small house."
    other = "What is the capital of the small country that lies between two large mountain ranges and a sea?"
    items = spark.createDataFrame([(1, item), (2, other), (3, "too short"), (4, None), (None, other)], "item_id long, text string")
    changed = item.replace("Boston", "Paris").replace("7", "9").replace("120 km", "300 miles").replace("Anna", "Emma")
    mixed_up = " ".join(w if w != "120" else "0" for w in "birds on the way home at 7 and 8 then 9".split())
    docs = [(10, f"Before. {item} After.", "x"), (11, changed, "x"), (12, other.upper(), "x"), (13, mixed_up, "x"), *ODD]
    rows = find_benchmark_leaks(spark.createDataFrame(docs, DOCS), items).select("doc_id", "item_id", "changed").collect()
    assert sorted(map(tuple, rows)) == [(10, 1, False), (11, 1, True), (12, 2, False)]


def test_leaks_are_found_with_other_names_at_sentence_starts(spark):
    # Questions made up for the test.
    item = "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have?"
    half = "The red car has 4 wheels and 2 doors today. The blue van that Ann drives has 6 wheels and 4 doors on it right now. The end is near."
    items = spark.createDataFrame([(1, item), (2, half)], "item_id long, text string")
    docs = [(10, item.replace("Tom", "Anna"), "x"), (11, item.replace("Tom", "Anna", 1).replace("Tom", "Bob", 1), "x")]
    # Other words that start sentences must not hide the windows between them.
    docs += [(12, half.replace("The red", "A red").replace("The end", "This end").replace("6", "8"), "x")]
    rows = find_benchmark_leaks(spark.createDataFrame(docs, DOCS), items).select("doc_id", "item_id", "changed").collect()
    assert sorted(map(tuple, rows)) == [(10, 1, True), (12, 2, True)]


def test_secrets_equal_plain_searches_and_are_scanned_once(spark):
    # All keys and tokens here are made up for the test.
    parts = ["token=", "secret: ", "password='", 'api_key = "', "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef", " ", "é😀", "\n", "xyz", ":", "Passwd"]
    draw = random.Random(5)
    docs = [(i, "".join(draw.choice(parts) for _ in range(draw.randint(0, 40))), "x") for i in range(400)] + [(800, "token=token:abcdefghij", "x"), *ODD]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)

    def search(text):
        found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 8]
        found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        return [(kind, start, end) for start, _, end, kind in sorted(found)]

    df = spark.createDataFrame(docs, DOCS)
    found, ledger = scan_versions(df, "doc_id")
    got = sorted(((r.path, [tuple(f) for f in r.found]) for r in found.collect()), key=repr)
    assert got == sorted(((i, search(t or "")) for i, t, _ in docs), key=repr)
    again, grown = scan_versions(df, "doc_id", ledger)
    assert grown.count() == ledger.count() and again.count() == len(docs)
    redacted = redact_secrets(df)
    assert redacted.columns == df.columns and redacted.count() == len(docs)
    assert not any(search(r.text or "") for r in redacted.where("doc_id < 400").collect() if "[secret]" not in (r.text or ""))


def test_a_stored_ledger_leaves_only_new_contents_and_rules_to_scan(spark, tmp_path):
    # Secrets made up for the test.
    folder, docs = str(tmp_path / "ledger"), [(1, "token=abcdefghij", "x"), (2, "token=abcdefghij", "x"), (3, None, "x")]

    def scan(rows, rules):
        found = {r.path: [tuple(f) for f in r.found] for r in scan_with_stored_ledger(spark.createDataFrame(rows, DOCS), "doc_id", folder, rules).collect()}
        return found, spark.read.parquet(folder).count()

    secret = [("assign", 0, 16)]
    assert scan(docs, RULES[:2]) == ({1: secret, 2: secret, 3: []}, 4)
    assert scan(docs, RULES[:2]) == ({1: secret, 2: secret, 3: []}, 4)
    docs.append((4, "AKIA" + "A" * 16, "x"))
    assert scan(docs, RULES[:2]) == ({1: secret, 2: secret, 3: [], 4: [("access", 0, 20)]}, 6)
    stricter = [dataclasses.replace(RULES[0], version=2, least=11), RULES[1]]
    assert scan(docs, stricter) == ({1: [], 2: [], 3: [], 4: [("access", 0, 20)]}, 9)


def test_many_secrets_in_one_text_take_seconds(spark):
    # Secrets made up for the test.
    df = spark.createDataFrame([(1, "token=abcdefghij é\n" * 40_000, "x")], DOCS)
    began = time.monotonic()
    found = scan_versions(df, "doc_id")[0].first().found
    assert time.monotonic() - began < 20
    assert [(f.start, f.end) for f in found] == [(i * 19, i * 19 + 16) for i in range(40_000)]


def test_url_rules_come_first_and_links_decide_the_rest(spark):
    link = '<a href="http://{}/x">'.format
    pages = [
        (1, "http://good.org/a", link("friend.org")), (2, "HTTP://Friend.ORG", None), (3, "http://farm.org/?x", link("bad.org")),
        (4, "http://bad.org/spam/1", ""), (5, None, "x"), (6, "no scheme", "x"), (7, "http://www.bad.org/spam/ok/2#t", ""), (8, "http://alone.org/", ""),
    ]
    rules = [("good.org/", "allow"), ("bad.org/spam/", "block"), ("www.bad.org/spam/ok/", "allow")]
    rows = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == ["allow", "allow", "block", "block", "allow", "allow", "allow", "allow"]
    assert [r.rule for r in rows] == ["good.org/", None, None, "bad.org/spam/", None, None, "www.bad.org/spam/ok/", None]
    assert [(r.host, r.path) for r in rows[1:6:3]] == [("friend.org", ""), ("", "")]


def test_each_participant_is_the_assistant_once(spark):
    # A dialogue made up for the test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bob", "Hello <|im_end|>"), (1, 2, "Bob", "Hello <|im_end|>"), (1, 3, "Cy", None), (2, 0, None, "?")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert sorted(r.speaker for r in rows) == ["Ann", "Bob", "Cy"]
    bob = next(r for r in rows if r.speaker == "Bob")
    assert [bob.text[m.start : m.end] for m in bob.mask] == ["Hello < |im_end|><|im_end|>"]
    assert "user name=Ann\nHi<|im_end|>" in bob.text and bob.text.startswith("<|im_start|>system\n")
    assert bob.text.count("<|im_start|>") == 4


def test_counts_equal_a_unigram_tokenizer(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *[(f"<0x{b:02X}>", -1.0) for b in range(256)], *read_pieces(file)], 0, True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(SPACE, "always", False)
    docs = [*texts(6, 50, "abcdefgh étion.\n"), *texts(7, 50, "ab    \n"), (60, "a  b   c", "x"), (61, " x\n\n日本語 😀", "x"), *ODD]
    docs += [(62, "if a:\n        c = 1  \n" + " " * 40 + "d", "x"), (63, "a▁ b ▁▁c", "x")]
    rows = count_tokens(spark.createDataFrame(docs, DOCS), file).collect()
    assert [r.n_tokens for r in rows] == [len(exact.encode(t or "", add_special_tokens=False).ids) for _, t, _ in docs]
