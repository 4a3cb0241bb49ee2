"""Secret scans over every version of a corpus, each content and rule version once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsales.llm.staging import staged
from starsales.sources.bronze import table_exists


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` are secrets of ``kind`` if ``group`` has at least ``least`` characters.

    Matches are found first and judged then: one that is too short still uses up its text. ``hint`` is a
    cheaper pattern that every text with a secret matches.
    """

    kind: str
    version: int
    pattern: str
    group: int
    least: int
    hint: str


ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds in the order in which findings at one place are listed. A changed rule takes a new version.
RULES = [
    Rule("assign", 1, ASSIGNED, 1, 8, r"""(?i:word|passwd|secret|token|key)["']?\x20*[:=]"""),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16, "AKIA"),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32, r"[0-9a-f]{32}"),
    Rule("github", 1, r"gh[opsur]_[A-Za-z0-9]+", 0, 40, r"gh[opsur]_"),
    Rule("jwt", 1, r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40, "eyJ"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", 0, 32, "PRIVATE KEY"),
]
BASE_KINDS = ("assign", "access", "hex")

LEDGER = "blob string, kind string, version int, spans array<struct<start:int,end:int>>"
PARTS = "array<struct<length:int,size:int,secret:boolean>>"


def matched_parts(text: Column, rule: Rule) -> Column:
    """The rule's matches in ``text``, in order: their size, and their length with the text since the match before.

    The text between matches and the matches themselves, put end to end, are the text, so the lengths add up to
    every position.
    """
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    between = F.slice(F.split(text, rule.pattern, -1), 1, F.size(whole))
    parts = F.arrays_zip(
        F.transform(whole, F.length).alias("size"), F.transform(judged, F.length).alias("judged"), F.transform(between, F.length).alias("gap")
    )
    return F.transform(
        parts, lambda p: F.struct((p["gap"] + p["size"]).alias("length"), p["size"].alias("size"), (p["judged"] >= rule.least).alias("secret"))
    )


def _ledger_rows(scanned: DataFrame) -> DataFrame:
    """A ledger row for each scanned pair. Lengths are added up in a window, so the cost grows with the matches, not their square."""
    pair = ["blob", "kind", "version"]
    has_secret = F.exists("parts", lambda p: p["secret"])
    matches = scanned.where(has_secret).select(*pair, F.posexplode("parts").alias("place", "part")).select(*pair, "place", "part.*")
    matches = matches.withColumn("end", F.sum("length").over(Window.partitionBy(*pair).orderBy("place")).cast("int"))
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "end")
    found = matches.where("secret").groupBy(*pair).agg(F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<start:int,end:int>>").alias("spans")
    return found.union(scanned.where(~has_secret).select(*pair, none))


def _contents(versions: DataFrame, path: str) -> DataFrame:
    own = versions.select(F.col(path).alias("path"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return own.withColumn("blob", F.sha2("text", 256))


def _pair(rule: Rule) -> Column:
    return F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"))


def _scan_unseen(contents: DataFrame, ledger: DataFrame | None, rules: list[Rule]) -> DataFrame:
    """Ledger rows for the pairs of content and rule version that ``ledger`` lacks."""
    wanted = F.array(*[_pair(r) for r in rules])
    blobs = contents.groupBy("blob").agg(F.first("text").alias("text"))
    if ledger is None:
        due = blobs.withColumn("due", wanted)
    else:
        done = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("done"))
        due = blobs.join(done, "blob", "left").withColumn("due", F.array_except(wanted, F.coalesce("done", F.array().cast("array<struct<kind:string,version:int>>"))))
    none = F.array().cast(PARTS)
    results = F.array(
        *[
            F.when(
                F.array_contains("due", _pair(r)),
                F.struct(
                    F.lit(r.kind).alias("kind"),
                    F.lit(r.version).alias("version"),
                    F.when(F.col("text").rlike(r.hint), matched_parts(F.col("text"), r)).otherwise(none).alias("parts"),
                ),
            )
            for r in rules
        ]
    )
    scanned = staged(due.where(F.size("due") > 0).select("blob", results.alias("results")), "matches")
    return _ledger_rows(scanned.select("blob", F.explode("results").alias("r")).where("r is not null").select("blob", "r.*"))


def _findings(places: DataFrame, ledger: DataFrame, rules: list[Rule]) -> DataFrame:
    """What the ledger says about each place under the current rules."""
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    current = F.struct("kind", "version").isin(*[_pair(r) for r in rules])
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.col("rank"), s["end"].alias("end"), F.col("kind")))
    # A set, since two runs at a time can each add the same pair.
    found = F.array_sort(F.flatten(F.collect_set(spans))).alias("found")
    listed = ledger.where(current & (F.size("spans") > 0)).withColumn("rank", order["kind"]).groupBy("blob").agg(found)
    shaped = F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return places.join(listed, "blob", "left").select("path", "blob", F.coalesce(shaped, empty).alias("found"))


def scan_versions(versions: DataFrame, path: str, ledger: DataFrame | None = None, rules: list[Rule] = RULES) -> tuple[DataFrame, DataFrame]:
    """Findings for every row of ``versions``, and the ledger to pass to the next scan.

    ``versions`` has a ``path`` column that names a place, and ``text``, what it held at some time. The ledger has a row for
    each content and rule version scanned so far; only pairs missing there are scanned, and each content
    once, however many places share it. The first result has ``path``, ``blob`` (the content's SHA-256) and ``found``, an array of ``kind``,
    ``start`` and ``end``, ordered by start and then as ``rules`` lists the kinds. A null text is an empty one; null
    paths are scanned like others.
    """
    contents = _contents(versions, path)
    fresh = _scan_unseen(contents, ledger, rules)
    full = fresh if ledger is None else ledger.unionByName(fresh)
    return _findings(contents.select("path", "blob"), full, rules), full


def scan_with_stored_ledger(versions: DataFrame, path: str, ledger_dir: str, rules: list[Rule] = RULES) -> DataFrame:
    """Findings as in :func:`scan_versions`, with the ledger kept in ``ledger_dir`` from run to run.

    Each pair is one row, so a run that stops while it adds its rows leaves only pairs that are done; the next run scans the rest.
    """
    spark, contents = versions.sparkSession, _contents(versions, path)
    stored = spark.read.schema(LEDGER)
    known = stored.parquet(ledger_dir) if table_exists(spark, ledger_dir) else None
    _scan_unseen(contents, known, rules).write.mode("append").parquet(ledger_dir)
    return _findings(contents.select("path", "blob"), stored.parquet(ledger_dir), rules)


def span_text(found: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other columns and texts stay as they are.

    Overlapping secrets become one mark.
    """
    found, _ = scan_versions(docs.withColumn("path", F.lit(None)), "path")
    found = found.where(F.size("found") > 0).groupBy(F.col("blob").alias("_blob")).agg(F.first("found").alias("_found"))
    text, start = F.col("text"), F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    cut = F.aggregate(
        "_found",
        start,
        lambda seen, s: F.struct(
            F.when(s["start"] >= seen["at"], F.concat(seen["out"], F.substring(text, seen["at"] + 1, s["start"] - seen["at"]), F.lit(mark)))
            .otherwise(seen["out"])
            .alias("out"),
            F.greatest(seen["at"], s["end"]).alias("at"),
        ),
        lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text))),
    )
    clean = F.when(F.col("_found").isNull(), text).otherwise(cut)
    joined = docs.join(found, F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256) == F.col("_blob"), "left")
    return joined.select(*[clean.alias("text") if c == "text" else F.col(c) for c in docs.columns])
