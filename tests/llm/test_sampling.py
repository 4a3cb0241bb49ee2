"""Samples are bounded and the same for every partitioning."""

from starsales.llm.sampling import hash_sample


def _ids(rows):
    return sorted(r["id"] for r in rows.collect())


def test_samples_are_bounded_and_don_t_depend_on_partitions(spark):
    rows = spark.range(50_000)
    one = _ids(hash_sample(rows.repartition(1), ["id"], 2_000))
    assert 1_600 < len(one) <= 2_000
    assert one == _ids(hash_sample(rows.repartition(13), ["id"], 2_000))


def test_small_empty_and_repeated_rows(spark):
    assert len(_ids(hash_sample(spark.range(100), ["id"], 2_000))) == 100
    assert _ids(hash_sample(spark.range(0), ["id"], 2_000)) == []
    same = spark.range(5_000).selectExpr("id", "null as key")
    assert hash_sample(same, ["key"], 1_000).count() <= 1_000
