"""Scanning documents for secrets through an incremental ledger of contents.

Each text is known by its SHA-256, its blob id. The ledger is a folder with
two tables: which blobs were scanned by which version of the rules, and what
was found in them. A run scans one document of each blob that the ledger does
not have for these rules, adds the outcome, and joins the findings back to
every document with that content, whichever version or copy it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` (Java syntax), kept if ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


#: Credentials assigned to a name, cloud access keys, and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)

_SCANNED = "blob binary, rules string"
_FOUND = "blob binary, rules string, kind int, start long, end long"


def rules_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr([astuple(r) for r in rules]).encode()).hexdigest()[:16]


def _blob() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob")


def _table(spark, path: str, schema: str) -> DataFrame:
    """A table of the ledger; a new ledger starts with empty ones."""
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)]
    spark.range(0).select(*empty).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _lengths(kind: int) -> Callable[[Column], Column]:
    return lambda match: F.struct(
        F.lit(kind).alias("kind"),
        F.length(match["gap"]).cast("long").alias("gap"),
        F.length(match["whole"]).cast("long").alias("size"),
        F.length(match["value"]).alias("value"),
    )


def _matches(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Spans of all kept matches in ``texts`` (``blob``, ``text``), in characters, end exclusive."""
    some = texts.where(F.col("text").rlike("|".join(f"(?:{r.pattern})" for r in rules)))
    found = []
    for kind, rule in enumerate(rules):
        # Text between matches and the matches themselves alternate, so running lengths give positions.
        pattern = F.lit(rule.pattern)
        parts = F.arrays_zip(
            F.split("text", rule.pattern, -1).alias("gap"),
            F.regexp_extract_all("text", pattern, F.lit(0)).alias("whole"),
            F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
        )
        found.append(F.transform(parts, _lengths(kind)))
    least = F.array(*[F.lit(r.least) for r in rules])
    so_far = Window.partitionBy("blob", "kind").orderBy("pos")
    return (
        some.select("blob", F.explode(F.array(*found)).alias("matches"))
        .select("blob", F.posexplode("matches").alias("pos", "m"))
        .select("blob", "pos", "m.*")
        # Repeated rows of one document give the same matches.
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
        .where(F.col("value") >= least[F.col("kind")])
        .select("blob", "kind", (F.col("end") - F.col("size")).alias("start"), "end")
    )


def scan_documents(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every document, scanning only contents that ``ledger`` does not know.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per document row with ``doc_id`` and ``findings``, an array of structs
    (``start``, ``kind`` as the rule's index, ``end``) in that order, empty if
    there are none. Null counts as an empty text. ``ledger`` is a folder that
    all executors share; runs add to it one at a time.
    """
    spark = docs.sparkSession
    version = rules_version(rules)
    scanned = _table(spark, f"{ledger}/scanned", _SCANNED)
    _table(spark, f"{ledger}/findings", _FOUND)

    known = scanned.where(F.col("rules") == version).select("blob")
    texts = docs.select(F.coalesce(F.xxhash64("doc_id"), F.lit(0)).alias("row"), "text", _blob())
    unseen = texts.groupBy("blob").agg(F.min("row").alias("row")).join(known, "blob", "left_anti")
    # The slim side is the one held in memory, so texts are moved but not sorted.
    first = texts.join(unseen.hint("shuffle_hash"), ["blob", "row"], "left_semi").select("blob", "text")
    stamp = F.lit(version).alias("rules")
    # Findings go first: a run that stops before its blobs are marked is simply done again.
    _matches(first, rules).select("blob", stamp, "kind", "start", "end").write.mode("append").parquet(f"{ledger}/findings")
    unseen.select("blob", stamp).write.mode("append").parquet(f"{ledger}/scanned")

    found = (
        spark.read.schema(_FOUND)
        .parquet(f"{ledger}/findings")
        .where(F.col("rules") == version)
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set(F.struct("start", "kind", "end"))).alias("findings"))
    )
    nothing = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return (
        docs.select("doc_id", _blob())
        .join(found, "blob", "left")
        .select("doc_id", F.coalesce("findings", nothing).alias("findings"))
    )


def secret_report(found: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts by kind, and all spans as ``kind:start:end`` text with its digest."""
    names = F.array(*[F.lit(r.kind) for r in rules])
    span = F.transform("findings", lambda f: F.concat_ws(":", names[f["kind"]], f["start"].cast("string"), f["end"].cast("string")))
    kinds = F.transform("findings", lambda f: f["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{r.kind}") for i, r in enumerate(rules)
    ]
    return found.select("doc_id", *counts, F.concat_ws(",", span).alias("spans")).select(
        "doc_id", *[f"n_{r.kind}" for r in rules], F.sha2("spans", 256).alias("base_sha256"), "spans"
    )
