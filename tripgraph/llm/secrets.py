"""Secret scans with an incremental ledger of content-addressed blobs.

Every version of every text is addressed by its SHA-256. The ledger records
which blob has been scanned by which version of which rule, with the spans
found. A scan reads only blobs that lack an entry for a current rule version,
each once however many paths hold it; findings reach the paths by a join on
the address.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph.llm.spans import SPAN, find_spans

ASSIGNMENT = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)

# A key runs from its first to its last line. Where the last line is missing, it
# ends with its body: lines of nothing but base64, or long runs of it in a line.
# Line breaks may be escaped, and lines indented, quoted or marked as comments.
# Possessive repeats keep the cost at the length of the text.
_LABEL = r"(?:[A-Z]+ ){0,3}PRIVATE KEY-----"
_BREAK = r"(?:\r?\n|\r|(?:\\+r)?\\+n)"
_MARGIN = r"""[\x20\t"'`,;>#*|]*+"""
_NEXT = rf"{_MARGIN}(?:\+{_MARGIN})?(?:{_BREAK}{_MARGIN})?"
_BASE64 = "[A-Za-z0-9+/]"
PRIVATE_KEY = (
    rf"-----BEGIN {_LABEL}(?:"
    rf"[^-]*+(?:-(?!----)[^-]*+)*+-{{5,6}}+END {_LABEL}"
    rf"|(?:{_NEXT}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{_MARGIN}{_BREAK}(?={_MARGIN}{_BREAK}))?+"
    rf"(?:{_NEXT}(?:{_BASE64}{{40,}}+|{_BASE64}++(?={_MARGIN}(?:{_BREAK}|\z)))(?!=))*+(?:{_NEXT}{_BASE64}++={{1,2}}+)?+)"
)


@dataclass(frozen=True)
class Rule:
    """A named pattern; a changed rule takes a new version, so that old blobs are scanned again."""

    kind: str
    pattern: str
    keep: Callable[[Column], Column]
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", ASSIGNMENT, lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 2)) >= 12),
    Rule("access", r"AKIA[A-Z0-9]+", lambda m: F.length(m) >= 18),
    Rule("hex", r"[0-9a-f]{16,}", lambda m: F.lit(True)),
    Rule("private_key", PRIVATE_KEY, lambda m: F.lit(True), version=2),
)

LEDGER = f"blob string, rule string, spans array<{SPAN}>"


def address(text: Column) -> Column:
    """Content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_unseen(
    versions: DataFrame, path: str, text: str, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """New ledger entries (blob, rule, spans) for what ``ledger`` lacks.

    ``versions`` holds one row per historical version: a path and its text.
    Repeated rows, equal texts under many paths and null paths are scanned
    once; other columns are ignored. Append the result to the ledger.
    """
    rows = versions.select(F.col(path).alias("path"), F.col(text).alias("text"), address(F.col(text)).alias("blob"))
    keys = F.array(*[F.lit(r.key) for r in rules])
    # One holder per blob: only addresses are grouped, so a blob with
    # countless copies never gathers its texts in one task.
    pending = rows.groupBy("blob").agg(F.min("path").alias("path")).withColumn("todo", keys)
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        pending = (
            pending.join(seen, "blob", "left")
            .withColumn("todo", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))))
            .where(F.size("todo") > 0)
        )
    p = pending.select(F.col("blob").alias("b"), F.col("path").alias("p"), "todo")
    texts = rows.join(p, (rows["blob"] == p["b"]) & rows["path"].eqNullSafe(p["p"]))
    entries = [
        F.when(
            F.array_contains("todo", r.key),
            F.struct(F.lit(r.key).alias("rule"), find_spans(F.col("text"), r.pattern, r.keep).alias("spans")),
        )
        for r in rules
    ]
    return (
        texts.select("blob", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
        .select("blob", "e.rule", "e.spans")
        .dropDuplicates(["blob", "rule"])
    )


def findings_by_path(
    versions: DataFrame, path: str, text: str, ledger: DataFrame, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """One row per version: ``path`` and one array of spans per rule kind.

    Reads the current rule versions' entries; a version without findings has
    empty arrays.
    """
    none = F.array().cast(f"array<{SPAN}>")
    found = (
        ledger.where((F.size("spans") > 0) & F.col("rule").isin([r.key for r in rules]))
        .groupBy("blob")
        .agg(*[F.first(F.when(F.col("rule") == r.key, F.col("spans")), ignorenulls=True).alias(r.kind) for r in rules])
    )
    rows = versions.select(F.col(path).alias(path), address(F.col(text)).alias("blob"))
    return rows.join(found, "blob", "left").select(path, *[F.coalesce(r.kind, none).alias(r.kind) for r in rules])


def redact(versions: DataFrame, text: str, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with every secret the ledger knows replaced by its kind in brackets.

    Columns and rows stay as they are but for ``text``. A secret is replaced
    wherever its string occurs in the text; longer ones go first.
    """
    kind = F.substring_index("rule", "@", 1)
    secret = F.explode("spans").alias("span")
    found = (
        ledger.where(F.col("rule").isin([r.key for r in rules]))
        .select("blob", kind.alias("kind"), secret)
        .groupBy("blob")
        .agg(F.collect_set(F.struct(F.length("span.match").alias("n"), "span.match", "kind")).alias("found"))
        .select("blob", F.sort_array("found", asc=False).alias("found"))
    )
    rows = versions.select(F.struct("*").alias("row"), address(F.col(text)).alias("blob"))
    clean = F.aggregate(
        "found",
        F.col("row")[text],
        lambda t, s: F.replace(t, s["match"], F.concat(F.lit("["), s["kind"], F.lit("]"))),
    )
    return rows.join(found, "blob", "left").select(
        *[
            F.when(F.col("found").isNull(), F.col("row")[c]).otherwise(clean).alias(c) if c == text else F.col("row")[c].alias(c)
            for c in versions.columns
        ]
    )
