"""Stages of the corpus pipeline on rows with missing and repeated ids and clashing columns, all made up for the test."""

import os

from corpus_pipeline import keep_good, keep_one_of_each, keep_unseen_by_benchmarks
from starsales.llm import word_tokens
from starsales.llm.url_trust import judge_urls

ITEM = "A farmer has twelve brown cows and sells seven of them to a neighbour who lives near the old river bridge"
CLEAN = "Bread needs flour water salt and some patience before it can go into the hot oven for about an hour"


def test_stages_judge_rows_and_leave_columns_alone(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = [(None, ITEM, "a", 1.5), (5, ITEM, "b", 2.5), (5, CLEAN, "c", 3.5), (None, CLEAN + " or two", "d", None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, row string, kept double")
    clean = sorted(docs[2:], key=repr)
    assert sorted(map(tuple, keep_unseen_by_benchmarks(spark, df, str(tmp_path)).collect()), key=repr) == clean
    for stage in (keep_good, keep_one_of_each):
        left = stage(spark, df, str(tmp_path))
        assert left.columns == df.columns and {tuple(r) for r in left.collect()} <= set(docs)


def test_hosts_without_links_change_no_verdict(spark):
    link = '<a href="http://{}/x">'.format
    pages = [(1, "http://good.org/", link("middle.org")), (2, "http://middle.org/", link("bad.org")), (3, "http://bad.org/", None)]
    more = [(10 + i, f"http://good{i}.net/", None) for i in range(20)]
    rules = [("good.org/", "allow"), ("bad.org/", "block"), ("net/", "allow")]
    found = []
    for rows in (pages, pages + more):
        judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules)
        found.append({r.page_id: (r.verdict, r.trust, r.distrust) for r in judged.where("page_id < 10").collect()})
    assert found[0] == found[1] and found[0][2][0] == "allow"


def test_word_cache_is_bounded_by_bytes():
    cache = word_tokens.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    cache.words.most_bytes = 100_000
    unspaced = ["".join(chr(0x4E00 + (i * j) % 5000) for j in range(900)) for i in range(1, 40)]
    for text in unspaced:
        text += " often seen"
        want = b"".join(i.to_bytes(4, "little") for i in cache.exact.encode(text, add_special_tokens=False).ids)
        assert cache.encode([text]) == [want]
        assert sum(map(len, cache.words)) * cache.words.BYTES_A_CHARACTER <= 100_000
    assert {"often", "seen"} <= set(cache.words)
