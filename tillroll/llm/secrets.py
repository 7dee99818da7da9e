"""Secrets in texts, with a ledger that remembers what was already scanned.

Every text is addressed by its SHA-256.  The ledger holds, for each such blob,
the rules (with versions) that have read it and what they found.  A scan reads
only blobs with rules still missing, one copy of each, and the findings are
joined back to every document that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import spans
from tillroll.session import checkpoint, new_table_path
from tillroll.sources.tables import read_table

LEDGER_CONF = "spark.tillroll.secrets.ledger"

_ASSIGN = re.compile(
    r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# A run shorter than the least length cannot hold a longer one, so these may ask for it at once.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----")
_WEB_TOKEN = re.compile(r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}")
_HOSTING_TOKEN = re.compile(r"\bgh[pousr]_[A-Za-z0-9]{36}\b")


def _assignments(text: str) -> Iterator[re.Match]:
    if ":" in text or "=" in text:
        yield from (m for m in _ASSIGN.finditer(text) if len(m[1]) >= 8)


# Rule name with version: what it finds.  A changed rule needs a new version.
RULES: dict[str, Callable[[str], Iterator[re.Match]]] = {
    "assign@1": _assignments,
    "access@1": _ACCESS.finditer,
    "hex@1": _HEX.finditer,
    "private_key@1": _PRIVATE_KEY.finditer,
    "web_token@1": _WEB_TOKEN.finditer,
    "hosting_token@1": _HOSTING_TOKEN.finditer,
}
BASE_KINDS = ["assign", "access", "hex"]
_KINDS = [rule.split("@")[0] for rule in RULES]

_LEDGER = "blob binary, rules array<string>, found array<struct<kind:string,start:long,end:long>>"
_LEDGER_ARROW = pa.schema(
    [("blob", pa.binary()), ("rules", pa.list_(pa.string())), ("found", pa.list_(spans.SPAN_TYPE))]
)


def find_secrets(text: str | None, rules: list[str]) -> list[spans.Span]:
    """Spans of the given rules in the whole text, by start and then kind."""
    found = [(r.split("@")[0], m.start(), m.end()) for r in rules for m in RULES[r](text or "")]
    return sorted(found, key=lambda s: (s[1], _KINDS.index(s[0])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(blob: bytes, text: str | None, rules: list[str]) -> dict:
        found = [dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text, rules)]
        return {"blob": blob, "rules": rules, "found": found}

    return spans.map_texts(batches, _LEDGER_ARROW, row)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """What the ledger holds; a folder that does not exist yet is an empty ledger."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(_LEDGER).parquet(path)
    return spark.createDataFrame([], _LEDGER)


def scan_new_blobs(versions: DataFrame, ledger_path: str) -> DataFrame:
    """Scan what the ledger lacks, add it there, and return every version's findings.

    ``versions`` has ``doc_id`` (any identifier of a path and version) and
    ``text``; a null text counts as empty.  The result has one row per input
    row: ``doc_id``, ``blob`` and ``found``.  A scan that was interrupted adds
    nothing, and one that is repeated adds rows with the same findings, which
    count once.
    """
    spark = versions.sparkSession
    rules = F.array(*map(F.lit, RULES))
    blobs = versions.select("doc_id", "text", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob"))
    addresses = checkpoint(blobs.select("doc_id", "blob"))
    known = read_ledger(spark, ledger_path).groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_list("rules"))).alias("_known")
    )
    # One copy of each blob is read; which one does not matter, as their texts are equal.
    due = checkpoint(
        addresses.groupBy("blob").agg(F.min("doc_id").alias("_copy")).join(known, "blob", "left")
        .select(F.col("blob").alias("_blob"), "_copy", F.array_except(rules, F.coalesce("_known", F.array().cast("array<string>"))).alias("rules"))
        .where(F.size("rules") > 0)
    )
    same = (F.col("blob") == F.col("_blob")) & F.col("doc_id").eqNullSafe(F.col("_copy"))
    unseen = blobs.join(due.hint("shuffle_hash"), same).select("blob", "text", "rules")
    unseen.mapInArrow(_scan, _LEDGER).write.mode("append").parquet(ledger_path)

    current = F.array(*map(F.lit, _KINDS))
    found = F.array_distinct(F.flatten(F.collect_list("found")))
    findings = checkpoint(
        read_ledger(spark, ledger_path).where(F.size("found") > 0).groupBy("blob")
        .agg(F.filter(found, lambda s: F.array_contains(current, s["kind"])).alias("found"))
    )
    return addresses.join(findings, "blob", "left").select(
        "doc_id", "blob", F.coalesce("found", F.array().cast("array<struct<kind:string,start:long,end:long>>")).alias("found")
    )


def _joined(found, kinds: list[str]):
    """Spans of ``kinds`` by start and then kind, as text."""
    order = F.array(*map(F.lit, _KINDS))
    own = F.filter(found, lambda s: s["kind"].isin(kinds))
    keyed = F.transform(own, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts, a digest of the basic kinds, and all spans.

    The ledger lies where ``spark.tillroll.secrets.ledger`` says; without that
    setting each run starts a new one.
    """
    ledger = spark.conf.get(LEDGER_CONF, None) or new_table_path(spark, "secrets-ledger")
    found = scan_new_blobs(read_table(spark, folder, "documents"), ledger)
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_joined(F.col("found"), BASE_KINDS), 256).alias("base_sha256"),
        _joined(F.col("found"), _KINDS).alias("spans"),
    )
