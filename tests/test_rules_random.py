"""Column rules against plain-Python restatements of the source's rules, on
a few thousand generated strings (seeded, so failures reproduce)."""

import datetime as dt
import random
import urllib.parse

from pyspark.sql import functions as F

from pagemill.functions import hits as hit_rules
from pagemill.functions import urls

SEED = 20260501
# Every string and hit below is generated for the tests, many of them malformed on purpose.


def python_date(text):
    """What the source does: strptime with a fixed format, then UTC."""
    try:
        value = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except (ValueError, TypeError):
        return None
    return int(value.replace(tzinfo=dt.timezone.utc).timestamp())


def date_texts(n):
    rng = random.Random(SEED)
    pieces = {
        "y": lambda: rng.choice(["1969", "2023", "0000", "0001", "9999", "123", "12345", "2024"]),
        "m": lambda: rng.choice(["1", "01", "12", "13", "0", "00", "7", " 7", "007"]),
        "d": lambda: rng.choice(["1", "01", "29", "30", "31", "32", "0", " 5", "  5", "05"]),
        "h": lambda: rng.choice(["0", "00", "23", "24", "9", "09", " 9"]),
        "mi": lambda: rng.choice(["0", "00", "59", "60", "5", "05"]),
        "s": lambda: rng.choice(["0", "00", "59", "60", "61", "5", "5.5", "05"]),
        "t": lambda: rng.choice(["T", "t", " ", "TT", ""]),
        "z": lambda: rng.choice(["Z", "z", "", "+02", "+00:00", "ZZ", " Z"]),
    }
    out = []
    for _ in range(n):
        p = {k: f() for k, f in pieces.items()}
        out.append(f"{p['y']}-{p['m']}-{p['d']}{p['t']}{p['h']}:{p['mi']}:{p['s']}{p['z']}")
    for _ in range(n // 2):
        # mostly valid texts: padded or not, either case, random calendar days
        y, m, d = rng.randint(1, 9999), rng.randint(1, 12), rng.randint(1, 31)
        h, mi, s = rng.randint(0, 23), rng.randint(0, 59), rng.randint(0, 59)
        pad = rng.choice([True, False])
        fmt = (lambda v: f"{v:02d}") if pad else str
        out.append(f"{y:04d}-{fmt(m)}-{fmt(d)}{rng.choice('Tt')}{fmt(h)}:{fmt(mi)}:{fmt(s)}{rng.choice('Zz')}")
    return out + ["2024-02-29T00:00:00Z", "2023-02-29T00:00:00Z", "1969-07-21", ""]


def test_dates_match_strptime(spark):
    texts = date_texts(3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.s for r in df.select("t", F.unix_seconds(hit_rules.parse_date(F.col("t"))).alias("s")).collect()}
    mismatches = [(t, got[t], python_date(t)) for t in texts if got[t] != python_date(t)]
    assert mismatches == []
    assert sum(v is not None for v in got.values()) > 1000


def python_split(url):
    parts = url.split("/")
    if len(parts) < 4 or parts[0] != "s3:":
        return (False, None, None)
    return (True, parts[2], "/".join(parts[3:]))


def test_object_urls_match_the_source_split(spark):
    rng = random.Random(SEED)
    alphabet = ["s3:", "S3:", "s3a:", "/", "//", "b", "key", ".", "..", " ", "?", "é", "x.jpg", ""]
    texts = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(3000)})
    df = spark.createDataFrame([(t,) for t in texts], "u string")
    u = F.col("u")
    rows = df.select("u", urls.object_url_valid(u).alias("v"), urls.object_bucket(u).alias("b"),
                     urls.object_key(u).alias("k")).collect()
    assert [(r.u, (r.v, r.b, r.k)) for r in rows] == [(t, python_split(t)) for t in texts]


def test_form_encoding_matches_urlencode(spark):
    rng = random.Random(SEED)
    alphabet = list("aZ09-_.~ *+/&=?%#éß月🌕\t") + ["​"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(1000)]
    df = spark.createDataFrame([(t,) for t in texts], "q string")
    got = [r.e for r in df.select(urls.form_encode(F.col("q")).alias("e")).collect()]
    assert got == [urllib.parse.urlencode({"q": t})[2:] for t in texts]


def python_hit(h):
    """The hit rules in plain Python: (reason, item_id, title, description, date, href)."""
    data = h.get("data") if isinstance(h, dict) else None
    if not isinstance(data, list) or not data:
        return ("no_data",)
    d0 = data[0]
    d0 = d0 if isinstance(d0, dict) else {}
    for key, reason in (("item_id", "no_item_id_key"), ("title", "no_title_key"), ("date_created", "no_date_key")):
        if key not in d0:
            return (reason,)
    when = python_date(d0["date_created"]) if isinstance(d0["date_created"], str) else None
    if when is None:
        return ("bad_date",)
    links = h.get("links")
    if not isinstance(links, list):
        return ("no_links",)
    images = [link for link in links if isinstance(link, dict) and link.get("render") == "image"]
    if not images:
        return ("no_image_link",)
    if any("href" not in link for link in images) or images[0]["href"] is None:
        return ("null_href",)
    description = d0["description"] if "description" in d0 else "MISSING DESCRIPTION"
    return (None, d0["item_id"], d0["title"], description, when, images[0]["href"])


def random_hits(n):
    rng = random.Random(SEED)
    texts = ["a", "", " Mond  ", "Éclipse 月 🌕", "line\nbreak", None]
    dates = ["1969-07-21T00:00:00Z", "1969-7-21t0:0:0z", "2023-02-30T00:00:00Z", "2023-01-01", "x", None, 7]
    out = []
    for i in range(n):
        d0 = {"item_id": f"ID-{i}", "title": rng.choice(texts), "description": rng.choice(texts),
              "date_created": rng.choice(dates), "center": "JSC"}
        for key in ("item_id", "title", "description", "date_created"):
            if rng.random() < 0.08:
                d0.pop(key)
            elif key == "item_id" and rng.random() < 0.05:
                d0[key] = None
        links = []
        for _ in range(rng.randint(0, 3)):
            link = {"href": f"https://h.example/{rng.choice(['a.jpg', 'b.PNG?v=2', 'c.v2.tif', 'dir/', 'noext'])}",
                    "rel": "preview", "render": rng.choice(["image", "Image", "text", None, "image"])}
            if link["render"] is None and rng.random() < 0.5:
                link.pop("render")
            if rng.random() < 0.08:
                link.pop("href")
            elif rng.random() < 0.05:
                link["href"] = None
            links.append(link)
        h = {"href": "https://h.example/collection.json", "data": [d0] + ([{"item_id": "second"}] if rng.random() < 0.1 else []),
             "links": links}
        roll = rng.random()
        if roll < 0.03:
            h["data"] = []
        elif roll < 0.05:
            h["data"] = "not a list"
        elif roll < 0.07:
            h.pop("data")
        elif roll < 0.09:
            h.pop("links")
        elif roll < 0.11:
            h["links"] = {"href": "x"}
        out.append(h)
    return out


def test_hits_match_plain_python_rules(spark):
    import json

    from pagemill.operators import hits as hit_ops
    from tests.builders import envelope, page_responses, page_row
    hits = random_hits(1500)
    pages = [page_row(p + 1, page_id=p + 1, body=json.dumps(envelope(hits[p * 100:(p + 1) * 100])))
             for p in range(15)]
    df = page_responses(spark, pages)
    rows = hit_ops.hit_rows(df).select(
        "page_id", "hit_index", "reason", "item_id", "title", "description",
        F.unix_seconds("date_created").alias("when"), "image_href").collect()
    got = {((r.page_id - 1) * 100 + r.hit_index): r for r in rows}
    assert len(got) == len(hits)
    for i, h in enumerate(hits):
        expected = python_hit(h)
        r = got[i]
        if expected[0] is not None:
            assert r.reason == expected[0], (i, h, r)
        else:
            assert (r.reason, r.item_id, r.title, r.description, r.when, r.image_href) == expected, (i, h, r)
    assert 0 < sum(r.reason is None for r in rows) < len(rows)
