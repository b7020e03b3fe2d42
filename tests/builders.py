"""Builders of small captured tables for tests.  All hosts, ids and texts
are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pagemill import schemas

T0 = dt.datetime(2026, 4, 1, 12, 0, 0)


def page_row(response_id, run_id=1, page_id=1, status=200, body=b"", error=None, fetched_at=None,
             search_id=10, page_size=100, request_url=None, attempts=1, captured_at=None):
    if isinstance(body, (dict, list)):
        body = json.dumps(body).encode("utf-8")
    elif isinstance(body, str):
        body = body.encode("utf-8")
    fetched_at = fetched_at or T0 + dt.timedelta(seconds=response_id)
    url = request_url or f"https://api.example/search?q=crater&page={page_id}"
    return (response_id, run_id, search_id, page_id, page_size, url, status, None,
            None if body is None else bytearray(body), error, attempts, fetched_at, captured_at or fetched_at)


def page_responses(spark, rows):
    return spark.createDataFrame(rows, schemas.PAGE_RESPONSES)


def envelope(items, total=None, next_href=None):
    collection = {"version": "1.0", "items": items}
    if total is not None:
        collection["metadata"] = {"total_hits": total}
    if next_href is not None:
        collection["links"] = [{"rel": "next", "prompt": "Next", "href": next_href}]
    return {"collection": collection}


def hit(item_id="orb-7-118", title="Night side, third pass", description="Long exposure, lamp off",
        date="2011-03-09T17:45:10Z", links=None, drop=(), data_extra=None):
    d = {"center": "LAB2", "date_created": date, "description": description, "media_type": "image",
         "item_id": item_id, "title": title}
    for key in drop:
        d.pop(key, None)
    data = [d] + (data_extra or [])
    if links is None:
        links = [{"href": "https//files.example/p3/night~small.png", "rel": "preview", "render": "image"}]
    return {"href": "https://files.example/p3/", "data": data, "links": links}


def runs(spark, rows):
    """rows: (run_id, search_id, page_size, sampling_factor, target_root, state)."""
    full = [(r[0], r[1], r[2], r[3], r[4], T0 + dt.timedelta(hours=r[0]), None, r[5]) for r in rows]
    return spark.createDataFrame(full, schemas.INGEST_RUNS)
