"""Secret scanning over a ledger of content-addressed text versions.

Every version of every path is addressed by the SHA-256 of its text.  A
ledger remembers which (blob, rule version) pairs have been scanned and what
was found, so a scan reads only the pairs it has not seen, each distinct text
once, and findings are joined back to every path that ever held the text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,kind:string,end:int,version:int>"
LEDGER_SCHEMA = f"blob string, rules array<string>, spans array<{SPAN}>"
MARK, OTHER = "\x01", "\x02"


class Rule(NamedTuple):
    """Matches of ``pattern`` (leftmost, not overlapping) that ``keep``."""

    kind: str
    version: int
    pattern: str
    keep: Callable[[Column], Column]

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))[\x22']?\x20*[:=]\x20*[\x22']?([A-Za-z0-9+/_.=-]+)")

KEY_EDGE = r"-----{} [A-Z0-9 ]{{0,40}}PRIVATE KEY(?: BLOCK)?-----"
#: What may stand between the lines of a key that is quoted, indented or part of a program's string.
_GAP = r"(?:[\s>|#*\x22\x27+,]|\\[nr])*+"
_LINE_END = r"(?:[\x20\t\r\x22\x27+,]|\\r)*+(?:\n|\\n{})"
#: Headers and base64 text after the first line of a key whose last line is missing.  Short pieces belong to it if they
#: fill a line, or if they follow a long one and are no plain word.
_CUT_KEY = (
    rf"(?:{_GAP}(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID):[^\n\\]*+)*+"
    rf"(?:(?:{_GAP}[A-Za-z0-9+/=]{{16,}}+)++(?:\x20++[A-Za-z]*+[0-9+/=][A-Za-z0-9+/=]*+)?+"
    rf"|{_LINE_END.format('')}[\x20\t>|#*\x22\x27]*+[A-Za-z0-9+/=]++(?={_LINE_END.format('|$')}))*+")
#: A private key from its first line through its last.
PRIVATE_KEY = (KEY_EDGE.format("BEGIN") + r"(?:[^-]*+(?:-(?!----(?:BEGIN|END))[^-]*+)*+" + KEY_EDGE.format("END")
               + f"|{_CUT_KEY})")

RULES = [
    Rule("assign", 1, ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}", lambda m: F.lit(True)),
    Rule("hex", 1, r"[0-9a-f]{32,}", lambda m: F.lit(True)),
    Rule("private_key", 2, PRIVATE_KEY, lambda m: F.lit(True)),
    Rule("host_token", 1, r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|glpat-[A-Za-z0-9_-]{20,})",
         lambda m: F.lit(True)),
    Rule("signed_token", 1, r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}",
         lambda m: F.lit(True)),
]


def blob_id(text: Column) -> Column:
    """Content address of a text; a null text counts as the empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where ``rule`` matches, in code points, end exclusive.

    Matches are fenced with a mark no pattern can match and the text is split
    there, so every second piece is a match and the lengths of the pieces
    before it give its place."""
    pieces = F.split(F.regexp_replace(F.translate(text, MARK, OTHER), f"({rule.pattern})", f"{MARK}$1{MARK}"), MARK)
    none = F.array().cast(f"array<{SPAN}>")

    def step(seen: Column, piece: Column) -> Column:
        end = seen["at"] + F.length(piece)
        span = F.struct(seen["at"].alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                        end.alias("end"), F.lit(rule.version).alias("version"))
        return F.struct(
            end.alias("at"), (~seen["match"]).alias("match"),
            F.when(seen["match"] & rule.keep(piece), F.concat(seen["spans"], F.array(span)))
            .otherwise(seen["spans"]).alias("spans"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.lit(False).alias("match"), none.alias("spans")),
                        step, lambda a: a["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def scan_new_blobs(versions: DataFrame, ledger: DataFrame | None = None, text: str = "text",
                   rules: list[Rule] = RULES) -> DataFrame:
    """Ledger rows for the (blob, rule version) pairs not yet in ``ledger``.

    Returns ``blob``, the ids of the ``rules`` now scanned and the ``spans``
    found, sorted by start and rule order.  Each distinct text is scanned
    once, however many paths or versions hold it; a blob whose rules are all
    in the ledger is not scanned and gives no row."""
    blobs = (versions.select(blob_id(F.col(text)).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text"))
             .groupBy("blob").agg(F.first("text").alias("text")))
    todo = [F.lit(r.id) for r in rules]
    if ledger is None:
        blobs = blobs.withColumn("rules", F.array(*todo))
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("_seen"))
        blobs = (blobs.join(seen, "blob", "left")
                 .withColumn("rules", F.array_except(F.array(*todo), F.coalesce("_seen", F.array().cast("array<string>"))))
                 .where(F.size("rules") > 0))
    found = [F.when(F.array_contains("rules", r.id), find_spans(F.col("text"), r, i))
             .otherwise(F.array().cast(f"array<{SPAN}>")) for i, r in enumerate(rules)]
    return blobs.select("blob", "rules", F.sort_array(F.concat(*found)).alias("spans"))


def extend_ledger(versions: DataFrame, path: str, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """The ledger stored at ``path``, after the pairs it lacked were scanned
    and added to it.  A ledger that does not exist yet is begun."""
    read = versions.sparkSession.read.schema(LEDGER_SCHEMA)
    try:
        ledger = read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = None
    scan_new_blobs(versions, ledger, text, rules).write.mode("append").parquet(path)
    return read.parquet(path)


def findings_by_path(versions: DataFrame, ledger: DataFrame, text: str = "text",
                     rules: list[Rule] = RULES) -> DataFrame:
    """``versions`` with ``secret_spans``, what the ledger holds on its text
    for the current rule versions.

    A column of that name is replaced.  Texts without findings, null and
    empty texts get an empty array, and so do texts the ledger lacks."""
    current = [r.id for r in rules]
    hits = (ledger.where(F.size("spans") > 0).groupBy("blob")
            .agg(F.flatten(F.collect_list("spans")).alias("_spans"))
            .select(F.col("blob").alias("_blob"),
                    F.sort_array(F.array_distinct(F.filter(
                        "_spans", lambda s: F.concat_ws("@", s["kind"], s["version"]).isin(*current)))).alias("_spans")))
    return (versions.withColumn("_blob", blob_id(F.col(text))).join(hits, "_blob", "left")
            .withColumn("secret_spans", F.coalesce("_spans", F.array().cast(f"array<{SPAN}>")))
            .drop("_blob", "_spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; spans that
    begin inside an earlier one are covered by it."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        piece = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]),
                         F.lit("["), span["kind"], F.lit("]"))
        return (F.when(span["start"] >= done["at"], F.struct(span["end"].alias("at"), piece.alias("out")))
                .otherwise(F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out"))))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text)))))
