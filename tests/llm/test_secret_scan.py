import re

from pyspark.sql import functions as F

from pagemill.llm import secret_scan

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def base(row):
    return [(s["start"], s["rank"], s["end"]) for s in row["secret_spans"] if s["rank"] < 3]


def test_only_unseen_pairs_are_scanned(spark):
    # Made-up credentials.
    old, new = "password = abcdefghij", "token: 1234567890"
    first = spark.createDataFrame([("a", old), ("b", old), ("c", None)], "path string, text string")
    ledger = secret_scan.scan_new_blobs(first)
    assert ledger.count() == 2
    later = first.unionByName(spark.createDataFrame([("a", new)], first.schema))
    fresh = secret_scan.scan_new_blobs(later, ledger)
    assert [r["blob"] for r in fresh.collect()] == [later.where(F.col("text") == new).select(
        secret_scan.blob_id(F.col("text"))).first()[0]]
    changed = [r._replace(version=2) if r.kind == "hex" else r for r in secret_scan.RULES]
    again = secret_scan.scan_new_blobs(first, ledger, rules=changed)
    assert [r["rules"] for r in again.collect()] == [["hex@2"]] * 2
    by_path = secret_scan.findings_by_path(later, ledger.unionByName(fresh))
    assert sorted((r["path"], len(r["secret_spans"])) for r in by_path.collect()) == [
        ("a", 1), ("a", 1), ("b", 1), ("c", 0)]
