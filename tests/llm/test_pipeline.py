import corpus_pipeline
from pyspark.sql import functions as F

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_take_effect_on_what_is_left(spark, tmp_path):
    # Made up: "vile" marks the toxic texts, and the token is no real one.
    prose = [" ".join(f"{w}{(i * 7 + k) % 97}" for k, w in enumerate("river stone wind road light".split() * 6))
             for i in range(200)]
    rows = [(i, f"{t} vile vile {t}" if i % 2 else t, "en", "ab"[i % 3 == 0], len(t)) for i, t in enumerate(prose)]
    rows += [(1000, rows[0][1], "en", "a", 5), (1001, f"{prose[2]} x token = abcdefghijkl", "en", None, 5),
             (1002, None, None, None, None), (1003, "", "en", "a", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")).where("doc_id < 200").write.parquet(
        f"{tmp_path}/labels.parquet")
    left = docs
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, left, str(tmp_path))
        assert name == "packing" or out.columns == COLUMNS
        kept[name] = out.collect()
        left = spark.createDataFrame(kept[name], out.schema)
    ids = {name: {r["doc_id"] for r in found} for name, found in kept.items()}
    assert ids["toxicity"] == {*range(0, 200, 2), 1000, 1001, 1002, 1003}
    assert {0, 1002, 1003} <= ids["near_duplicates"] and 1000 not in ids["near_duplicates"]
    assert len(kept["secrets"]) == len(kept["near_duplicates"])
    assert not any("abcdefghijkl" in (r["text"] or "") for r in kept["secrets"])
    assert ids["mixing"] <= ids["secrets"] and len(kept["packing"]) == len(kept["mixing"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(kept["packing"])


def test_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
