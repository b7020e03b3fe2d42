"""Object URL splitting, key safety, hosts and form encoding."""

import pytest
from pyspark.sql import functions as F

from pagemill.functions import urls
from pagemill.operators import paging


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("url, bucket, key", [
    ("s3://maps/z7/tile 12.png", "maps", "z7/tile 12.png"),
    ("s3://b/", "b", ""),
    ("s3:///k", "", "k"),
    ("s3://b//k", "b", "/k"),
    ("s3://b/a b?c#d", "b", "a b?c#d"),
    ("s3:/x/b/k", "b", "k"),
])
def test_valid_object_urls(spark, url, bucket, key):
    assert one(spark, urls.object_url_valid, url) is True
    assert (one(spark, urls.object_bucket, url), one(spark, urls.object_key, url)) == (bucket, key)


@pytest.mark.parametrize("url", ["maps/z7/tile.png", "", "s3://b", "s3a://b/k", "S3://b/k", None])
def test_invalid_object_urls(spark, url):
    assert one(spark, urls.object_url_valid, url) is False
    assert one(spark, urls.object_bucket, url) is None and one(spark, urls.object_key, url) is None


@pytest.mark.parametrize("url, reason", [
    ("s3://b/p/images/a.jpg", None), ("s3://b/p/images/a b?.jpg", None), ("s3://b/p/images/é.jpg", None),
    ("s3://b", "invalid"), ("s3://b/", "empty"), ("s3://b//k", "absolute"), ("s3://b/p/../k", "dot_segment"),
    ("s3://b/p/./k", "dot_segment"), ("s3://b/p//k", "empty_segment"), ("s3://b/p/", "trailing_slash"),
    ("s3://b/p/a\tb", "control"),
])
def test_unsafe_keys(spark, url, reason):
    assert one(spark, urls.unsafe_key_reason, url) == reason


@pytest.mark.parametrize("url, host", [
    ("https://Assets.Example/a/b.jpg", "assets.example"), ("http://h.example?x=1", "h.example"),
    ("https://h.example", "h.example"), ("nohost/a", None), ("s3://b/k://x", "b"),
])
def test_hosts(spark, url, host):
    assert one(spark, urls.host, url) == host


def test_form_encoding(spark):
    assert one(spark, urls.form_encode, "a b*~-_.ö/&") == "a+b%2A~-_.%C3%B6%2F%26"


def test_search_url_with_and_without_page(spark):
    df = spark.createDataFrame([(" Crater  rim ", None, None, 25), ("crater", "IMAGE", 3, 100)],
                               "q string, media_type string, page_id long, page_size int")
    got = [r.u for r in df.select(paging.search_url(
        F.lit("https://api.example/search"), F.col("q"), F.col("media_type"), F.col("page_id"),
        F.col("page_size")).alias("u")).collect()]
    assert got == ["https://api.example/search?q=+Crater++rim+&page_size=25",
                   "https://api.example/search?q=crater&media_type=IMAGE&page=3&page_size=100"]
