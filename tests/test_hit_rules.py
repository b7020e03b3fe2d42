"""Field rules of the hit parser, on hits built in the test."""

import datetime as dt

import pytest

from pagemill.operators import hits as hit_ops
from pagemill.operators import responses
from tests.builders import envelope, hit, page_responses, page_row

EPOCH_1969_07_21 = -14169600


def parse_one(spark, one_hit):
    df = page_responses(spark, [page_row(1, body=envelope([one_hit]))])
    parsed = hit_ops.parse_search_hits(df).collect()
    rejected = hit_ops.quarantine_malformed_hits(df).collect()
    return parsed, rejected


def epoch(value):
    return int(value.replace(tzinfo=dt.timezone.utc).timestamp())


def test_golden_hit(spark):
    parsed, rejected = parse_one(spark, hit())
    assert rejected == []
    (row,) = parsed
    assert row.item_id == "orb-7-118"
    assert row.title == "Night side, third pass"
    assert row.description == "Long exposure, lamp off"
    assert epoch(row.date_created) == 1299692710  # 2011-03-09T17:45:10Z
    assert row.image_href == "https//files.example/p3/night~small.png"
    assert row.original_image_file_name == "night~small.png"
    assert row.image_file_extension == ".png"


def test_description_absent_null_empty(spark):
    assert parse_one(spark, hit(drop=("description",)))[0][0].description == "MISSING DESCRIPTION"
    assert parse_one(spark, hit(description=None))[0][0].description is None
    assert parse_one(spark, hit(description=""))[0][0].description == ""
    assert parse_one(spark, hit(description="MISSING DESCRIPTION"))[0][0].description == "MISSING DESCRIPTION"


def test_null_title_passes(spark):
    parsed, rejected = parse_one(spark, hit(title=None))
    assert parsed[0].title is None and rejected == []


def test_first_data_element_and_first_image_link(spark):
    links = [{"href": "https://h.example/captions.srt", "rel": "captions"},
             {"href": "https://h.example/a.PNG", "render": "image"},
             {"href": "https://h.example/b.gif", "render": "image"}]
    second = {"item_id": "other", "title": "x", "date_created": "2000-01-01T00:00:00Z"}
    parsed, _ = parse_one(spark, hit(links=links, data_extra=[second]))
    assert parsed[0].item_id == "orb-7-118"
    assert parsed[0].image_href == "https://h.example/a.PNG"


@pytest.mark.parametrize("date", ["1969-7-21T0:0:0Z", "1969-07-21t00:00:00z", "1969-07-21T00:00:00Z"])
def test_unpadded_and_lower_case_dates(spark, date):
    parsed, _ = parse_one(spark, hit(date=date))
    assert epoch(parsed[0].date_created) == EPOCH_1969_07_21


@pytest.mark.parametrize("date", ["1969-07-21T00:00:00Z\n", "1969-07-21", "1969-07-21T00:00:00.5Z", "1969-07-21T00:00:00+02",
                                  "2023-02-30T00:00:00Z", "1969-07-21T24:00:00Z", "69-07-21T00:00:00Z", None, 5])
def test_bad_dates_are_quarantined(spark, date):
    parsed, rejected = parse_one(spark, hit(date=date))
    assert parsed == []
    assert [r.reason for r in rejected] == ["bad_date"]


@pytest.mark.parametrize("make, reason", [
    (lambda: {"links": []}, "no_data"),
    (lambda: {**hit(), "data": []}, "no_data"),
    (lambda: {**hit(), "data": "x"}, "no_data"),
    (lambda: hit(drop=("item_id",)), "no_item_id_key"),
    (lambda: hit(drop=("title",)), "no_title_key"),
    (lambda: hit(drop=("date_created",)), "no_date_key"),
    (lambda: {k: v for k, v in hit().items() if k != "links"}, "no_links"),
    (lambda: hit(links=[]), "no_image_link"),
    (lambda: hit(links=[{"href": "https://h.example/a.jpg", "render": "Image"}]), "no_image_link"),
    (lambda: hit(links=[{"render": "image"}]), "null_href"),
    (lambda: hit(links=[{"href": "https://h.example/a.jpg", "render": "image"}, {"render": "image"}]), "null_href"),
    (lambda: hit(links=[{"href": None, "render": "image"}]), "null_href"),
])
def test_malformed_hits_name_the_first_broken_rule(spark, make, reason):
    parsed, rejected = parse_one(spark, make())
    assert parsed == []
    assert [r.reason for r in rejected] == [reason]


def test_unused_image_link_with_null_href_is_fine(spark):
    links = [{"href": "https://h.example/a.jpg", "render": "image"}, {"href": None, "render": "image"}]
    parsed, rejected = parse_one(spark, hit(links=links))
    assert parsed[0].image_href == "https://h.example/a.jpg" and rejected == []


@pytest.mark.parametrize("href, name, ext", [
    ("https://h.org/a.tar.gz", "a.tar.gz", ".gz"),
    ("https://h.org/a.JPG?x=1", "a.JPG?x=1", ".JPG?x=1"),
    ("https://h.org/dir/file", "file", ".org/dir/file"),
    ("https://h.org/dir/", "", ".org/dir/"),
    ("nodot", "nodot", ".nodot"),
])
def test_file_name_and_extension(spark, href, name, ext):
    parsed, _ = parse_one(spark, hit(links=[{"href": href, "render": "image"}]))
    assert (parsed[0].original_image_file_name, parsed[0].image_file_extension) == (name, ext)


def test_text_is_kept_byte_for_byte(spark):
    # Made-up text with blanks, tabs, accents, CJK, emoji and a zero-width space.
    title = "  Mond\tÉclipse 月 🌕\u200b "
    parsed, _ = parse_one(spark, hit(title=title, item_id=" id/1 "))
    assert parsed[0].title == title and parsed[0].item_id == " id/1 "


def test_non_string_item_id_is_null_in_quarantine(spark):
    bad = hit(item_id=17, drop=())
    bad["links"] = []
    _, rejected = parse_one(spark, bad)
    assert rejected[0].item_id is None and rejected[0].reason == "no_image_link"


def test_dates_are_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        from pyspark.sql import functions as F
        df = page_responses(spark, [page_row(1, body=envelope([hit(date="2023-03-12T02:30:00Z"),
                                                                 hit(date="1969-07-21T00:00:00Z")]))])
        got = [r.s for r in hit_ops.parse_search_hits(df).orderBy("hit_index")
               .select(F.unix_seconds("date_created").alias("s")).collect()]
        assert got == [1678588200, EPOCH_1969_07_21]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_explode_keeps_null_elements_and_json_text(spark):
    df = page_responses(spark, [page_row(1, body=envelope([{"b": 1, "a": [1, 2]}, None, "x", 3])),
                                page_row(2, body=envelope([])),
                                page_row(3, body=b"{}")])
    rows = sorted(responses.explode_page_hits(df).collect(), key=lambda r: (r.response_id, r.hit_index))
    assert [(r.response_id, r.hit_index) for r in rows] == [(1, 0), (1, 1), (1, 2), (1, 3)]
    import json
    assert [json.loads(r.item_json) for r in rows] == [{"a": [1, 2], "b": 1}, None, "x", 3]
