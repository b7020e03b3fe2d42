"""Plain-Python restatements of a few jobs, used as brute-force checks."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq

MARKER = b"Maximum number of search results have been displayed"


def read(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def page_outcome(row: dict) -> str:
    if row["error"] in ("retries_exhausted", "transport_error"):
        return row["error"]
    if row["status"] == 200:
        return "ok"
    if row["body"] is not None and MARKER in row["body"]:
        return "exhausted"
    return "api_error"


def envelope(body):
    if body is None:
        return None
    try:
        doc = json.loads(body.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("collection"), dict):
        return None
    if not isinstance(doc["collection"].get("items"), list):
        return None
    return doc


def walk_next_links(root: str) -> set[tuple]:
    rows = {r["response_id"]: r for r in read(root, "page_responses")}
    by_run: dict = {}
    for r in rows.values():
        by_run.setdefault(r["run_id"], []).append(r)
    out = set()
    for run_id, answers in by_run.items():
        order = lambda r: (r["fetched_at"], r["response_id"])
        probes = [r for r in answers if r["page_id"] is None]
        if not probes:
            continue
        current = max(probes, key=order)
        visited = set()
        step = 0
        while current is not None and current["response_id"] not in visited:
            visited.add(current["response_id"])
            out.add((run_id, step, current["response_id"], current["page_id"]))
            step += 1
            doc = envelope(current["body"]) if page_outcome(current) == "ok" else None
            if doc is None:
                break
            links = doc["collection"].get("links")
            nexts = [l for l in links if isinstance(l, dict) and l.get("rel") == "next"] \
                if isinstance(links, list) else []
            if not nexts or not isinstance(nexts[0].get("href"), str):
                break
            matches = [r for r in answers if r["request_url"] == nexts[0]["href"]]
            current = max(matches, key=order) if matches else None
    return out


def components(pairs: list[tuple[str, str]]) -> dict[str, tuple[str, int, int]]:
    """Union-find over item ids and image URLs: item -> (group id, items, urls)."""
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for item, href in pairs:
        find(("i", item))
        if href is not None:
            a, b = find(("i", item)), find(("h", href))
            if a != b:
                parent[a] = b
    groups: dict = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        items = sorted(n[1] for n in members if n[0] == "i")
        hrefs = [n for n in members if n[0] == "h"]
        for item in items:
            out[item] = (items[0], len(items), len(hrefs))
    return out


def outcome_counts_by_hour(root: str, lateness_days: int = 4) -> dict[tuple, int]:
    import datetime as dt
    rows = read(root, "page_responses")  # file order is capture order
    rows = sorted(enumerate(rows), key=lambda p: (p[1]["captured_at"], p[0]))
    counts: dict = {}
    seen = set()
    best_before = None
    i = 0
    while i < len(rows):
        j = i
        group = []
        while j < len(rows) and rows[j][1]["captured_at"] == rows[i][1]["captured_at"]:
            group.append(rows[j][1])
            j += 1
        for r in group:
            late = best_before is not None and r["fetched_at"] < best_before - dt.timedelta(days=lateness_days)
            if late or r["response_id"] in seen:
                continue
            seen.add(r["response_id"])
            hour = r["fetched_at"].astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0,
                                                                        tzinfo=None)
            key = (hour, page_outcome(r))
            counts[key] = counts.get(key, 0) + 1
        top = max(r["fetched_at"] for r in group)
        best_before = top if best_before is None else max(best_before, top)
        i = j
    return counts
