"""Exact ratio rounding against Python's exact fractions."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from starsales.functions.money import money_ratio, round_ratio, round_ratio_decimals


def _half_away(x: Fraction, places: int) -> Decimal:
    scaled = x * 10**places
    q, r = divmod(abs(scaled.numerator), scaled.denominator)
    if 2 * r >= scaled.denominator:
        q += 1
    sign = -1 if scaled < 0 else 1
    return Decimal(sign * q).scaleb(-places)


def test_ratios_round_half_away_from_zero_exactly(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(2000):
        cents = rng.choice([rng.randint(-10**6, 10**6), rng.randint(-10**15, 10**15), 45005, -45005])
        den = rng.choice([rng.randint(1, 50), rng.randint(-50, -1), rng.randint(1, 10**9), 0, 2, 20001])
        rows.append((Decimal(cents).scaleb(-2), den, Decimal(rng.randint(-10**9, 10**9)).scaleb(-2)))
    df = spark.createDataFrame(rows, "num decimal(28,2), den bigint, other decimal(28,2)")
    got = df.select(
        money_ratio(F.col("num"), F.col("den")).alias("m"),
        round_ratio(F.col("den"), F.lit(7), 4).alias("i"),
        round_ratio_decimals(F.col("num"), F.col("other"), 4).alias("s"),
    ).collect()
    for (num, den, other), r in zip(rows, got):
        want_m = None if den == 0 else _half_away(Fraction(num) / den, 2)
        assert r.m == want_m, (num, den, r.m, want_m)
        assert r.i == _half_away(Fraction(den, 7), 4)
        want_s = None if other == 0 else _half_away(Fraction(num) / Fraction(other), 4)
        assert r.s == want_s, (num, other, r.s, want_s)
