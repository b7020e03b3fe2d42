"""Removes passages that an earlier document holds too, byte by byte.

Of the 8-byte strings within any 50 bytes, the one with the smallest hash is
their anchor, so equal passages have equal anchors.  Every anchor is sent, with
the bytes around it that depend on it, to the partition that its hash names;
texts never meet elsewhere.

There the windows, lined up by their anchors, are sorted as one collection,
column by column: each round adds one symbol to every window and updates the
positional Burrows-Wheeler order (windows sorted by what they end in so far)
and how much each shares with the one before it.  Windows that share 50 bytes
stand together then, and all but those of the first document lose them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.session import ship_package

#: Bytes of a passage that counts as repeated.
LENGTH = 50
ANCHOR = 8
#: Places of an anchor within a passage, less one, and bytes around and with an anchor.
SPAN = LENGTH - ANCHOR
WIDTH = 2 * SPAN + ANCHOR
#: Stands for bytes outside a window; UTF-8 has no such byte.
NONE = 255
#: Bytes of text that are looked at, and packed, at once; longer texts are cut into overlapping pieces.
PIECE, PACKED = 1 << 21, 1 << 24
#: Stands for a missing id, so that such a document comes last.
LAST = (1 << 63) - 1

_PACK = "part int, ids binary, starts binary, windows binary, found binary"
_SPAN = np.dtype([("start", "<u4"), ("end", "<u4"), ("check", "<u4")])
_FOUND = np.dtype([("id", "<i8"), *_SPAN.descr])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _words(rows: np.ndarray, column: int) -> np.ndarray:
    """Eight bytes of each row from ``column`` on, as a number."""
    return np.ndarray(len(rows), "<u8", rows, column, (rows.shape[1],)).copy() if len(rows) else np.zeros(0, np.uint64)


def anchored_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which text each window is of, where in it the window's first column
    stands (which can be before its start), and the windows."""
    gap = bytes([NONE]) * SPAN
    data = np.frombuffer(gap + gap.join(texts) + gap + gap, np.uint8)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.cumsum(np.append(SPAN, sizes[:-1] + SPAN))
    anchors = np.ndarray(len(data) - ANCHOR + 1, "<u8", data, 0, (1,)).copy()
    place = np.uint64((1 << len(data).bit_length()) - 1)
    least = (_mix(anchors * np.uint64(0x9E3779B97F4A7C15)) & ~place) | np.arange(len(anchors), dtype=np.uint64)
    width = 1
    while width < SPAN + 1:
        step = min(width, SPAN + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    # Passages that lie within a text, and the runs of them that share an anchor.
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    long = sizes >= LENGTH
    edges[starts[long]] = 1
    edges[starts[long] + sizes[long] - LENGTH + 1] -= 1
    passage = np.flatnonzero(np.cumsum(edges, dtype=np.int8)[:len(least)])
    anchor = (least[passage] & place).astype(np.int64)
    first = np.flatnonzero(np.append(len(passage) > 0, (np.diff(anchor) != 0) | (np.diff(passage) > 1))[:len(passage)])
    last = np.append(first[1:], len(passage))[:len(first)] - 1
    corner = anchor[first] - SPAN
    rows = np.lib.stride_tricks.sliding_window_view(data, WIDTH)[corner]
    column = np.arange(WIDTH, dtype=np.uint8)
    low = (passage[first] - corner).astype(np.uint8)[:, None]
    high = (passage[last] + LENGTH - corner).astype(np.uint8)[:, None]
    rows[(column < low) | (column >= high)] = NONE
    text = np.searchsorted(starts, passage[first], side="right") - 1
    return text, corner - starts[text], rows


def repeated_in(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the first and the end column of what it shares with a
    window of a smaller id in passages of ``LENGTH``; both 0 if nothing."""
    size = len(rows)
    first, end = np.full(size, WIDTH, dtype=np.uint8), np.zeros(size, dtype=np.uint8)
    # Equal passages agree on 21 bytes before or after the anchor, so a window alone with both has none.
    near = np.zeros(size, dtype=bool)
    for columns in ((21, 29, 37, 42), (42, 50, 58, 63)):
        key = np.zeros(size, dtype=np.uint64)
        for column in columns:
            key = _mix(key * np.uint64(0xC2B2AE3D27D4EB4F) + _words(rows, column))
        order = np.argsort(key)
        same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
        near[order[same]] = near[order[same + 1]] = True
    order = np.flatnonzero(near)
    group = _words(rows, SPAN)[order]
    by_group = np.argsort(group, kind="stable")
    order = order[by_group]
    group = np.cumsum(np.append(0, np.diff(group[by_group]) != 0))[:len(order)] << 8
    shared = np.zeros(len(order), dtype=np.uint8)
    for column in range(WIDTH):
        if column > LENGTH and column % 4 == 0:  # leave out what can no longer share enough
            enough = shared >= column - SPAN
            enough[:-1] |= enough[1:]
            order, group, shared = order[enough], group[enough], shared[enough]
        if len(order) < 2:
            break
        symbol = group | rows[order, column]
        moved = np.argsort(symbol, kind="stable")
        symbol = symbol[moved]
        # Two windows that now follow each other share one byte more than the least shared between them.
        between = np.zeros(2 * len(order), dtype=np.int64)
        between[2::2], between[1::2] = moved[:-1] + 1, moved + 1
        least = np.minimum.reduceat(np.append(shared, 0).astype(np.uint8), between)[::2]
        shared = np.where(np.append(False, symbol[1:] == symbol[:-1]), least + np.uint8(1), np.uint8(0))
        order = order[moved]
        if column >= LENGTH - 1 and (shared >= LENGTH).any():
            heads = np.flatnonzero(shared < LENGTH)
            held = ids[order]
            smallest = np.repeat(np.minimum.reduceat(held, heads), np.diff(np.append(heads, len(order))))
            later = order[held > smallest]
            later = later[(rows[later, column] != NONE) & (rows[later, column - LENGTH + 1] != NONE)]
            first[later] = np.minimum(first[later], column - LENGTH + 1)
            end[later] = column + 1
    first[end == 0] = 0
    return first, end


def _spans(ids: np.ndarray, starts: np.ndarray, rows: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """What windows lose, with a checksum of the bytes, since ids can repeat."""
    out = np.zeros(len(ids), dtype=_FOUND)
    out["id"], out["start"], out["end"] = ids, starts + first, starts + end
    data = memoryview(rows.tobytes())
    at = np.arange(len(ids)) * WIDTH
    out["check"] = [zlib.crc32(data[a:b]) for a, b in zip((at + first).tolist(), (at + end).tolist())]
    return out


def _equal_windows(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Windows that a smaller id has in full."""
    key = np.zeros(len(rows), dtype=np.uint64)
    for column in [*range(0, WIDTH - 8, 8), WIDTH - 8]:
        key = _mix(key * np.uint64(0xC2B2AE3D27D4EB4F) + _words(rows, column))
    order = np.lexsort((ids, key))
    heads = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
    smallest = np.repeat(ids[order][heads], np.diff(np.append(heads, len(order))))
    return order[ids[order] > smallest]


def _packer(parts: int):
    def pack(ids: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        part = (_mix(_words(rows, SPAN)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        # Very common passages meet here already, so a task sends each of them once.
        again = _equal_windows(ids, rows)
        filled = rows[again] != NONE
        first, end = filled.argmax(1), WIDTH - filled[:, ::-1].argmax(1)
        found = _spans(ids[again], starts[again], rows[again], first, end)
        found_part = part[again]
        kept = np.ones(len(rows), dtype=bool)
        kept[again] = False
        kept = np.flatnonzero(kept)
        kept = kept[np.argsort(part[kept], kind="stable")]
        order = np.argsort(found_part, kind="stable")
        found, found_part, numbers = found[order], found_part[order], np.arange(parts + 1, dtype=np.uint64)
        cuts, found_cuts = np.searchsorted(part[kept], numbers), np.searchsorted(found_part, numbers)
        out = []
        for n in range(parts):
            own, lost = kept[cuts[n]:cuts[n + 1]], found[found_cuts[n]:found_cuts[n + 1]]
            if len(own) or len(lost):
                out.append((n, _squeeze(np.diff(ids[own], prepend=0)), _squeeze(starts[own]),
                            _squeeze(rows[own]), _squeeze(lost)))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), *[pa.binary()] * 4])],
            names=["part", "ids", "starts", "windows", "found"])
    return pack


def _squeeze(values: np.ndarray | bytes) -> bytes:
    data = bytes(values)
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", 3).compress(data, asbytes=True)


def _unsqueeze(data: bytes) -> bytes:
    return pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def _send_windows(docs: DataFrame, parts: int) -> DataFrame:
    """Packed windows of all ``docs`` (an id and a text as bytes) by the
    partition of their anchor."""
    pack = _packer(parts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, size, total = [], [], 0, 0

        def cut() -> None:
            if held:
                text, corner, rows = anchored_windows([data for _, _, data in held])
                ids, offsets = (np.array([h[i] for h in held], dtype=np.int64) for i in (0, 1))
                waiting.append((ids[text], offsets[text] + corner, rows))
                held.clear()

        for batch in batches:
            for key, text in zip(*batch.columns):
                key, text = key.as_py(), text.as_py() or b""
                for start in range(0, max(1, len(text) - LENGTH + 1), PIECE):
                    piece = text[start:start + PIECE + LENGTH - 1]
                    held.append((key, start, piece))
                    size, total = size + len(piece), total + len(piece)
                    if size >= PIECE:
                        cut()
                        size = 0
                    if total >= PACKED:
                        cut()
                        yield pack(*map(np.concatenate, zip(*waiting)))
                        waiting, size, total = [], 0, 0
        cut()
        if waiting and sum(len(w[0]) for w in waiting):
            yield pack(*map(np.concatenate, zip(*waiting)))

    return docs.mapInArrow(send, _PACK)


def _match_windows(table: pa.Table) -> pa.Table:
    """What the windows of one partition lose."""
    columns = {name: [_unsqueeze(x.as_py()) for x in table[name]] for name in ("ids", "starts", "windows", "found")}
    ids = np.concatenate([np.cumsum(np.frombuffer(x, np.int64)) for x in columns["ids"]])
    starts = np.frombuffer(b"".join(columns["starts"]), np.int64)
    rows = np.frombuffer(b"".join(columns.pop("windows")), np.uint8).reshape(-1, WIDTH)
    first, end = repeated_in(ids, rows)
    lost = np.flatnonzero(end)
    found = np.concatenate([np.frombuffer(b"".join(columns["found"]), _FOUND),
                            _spans(ids[lost], starts[lost], rows[lost], first[lost], end[lost])])
    packed = np.zeros(len(found), dtype=_SPAN)
    for name in _SPAN.names:
        packed[name] = found[name]
    ends = np.arange(len(found) + 1, dtype=np.int32) * _SPAN.itemsize
    spans = pa.BinaryArray.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(packed)])
    return pa.table({"_id": pa.array(found["id"]), "removed": spans})


def _without(text: bytes, spans: bytes) -> tuple[bytes, list[dict]]:
    """``text`` without the spans whose checksum fits, and what was removed."""
    removed: list[list[int]] = []
    for start, end, check in np.sort(np.frombuffer(spans, _SPAN), order="start").tolist():
        if end > len(text) or zlib.crc32(text[start:end]) != check:
            continue
        if removed and start <= removed[-1][1]:
            removed[-1][1] = max(end, removed[-1][1])
        else:
            removed.append([start, end])
    edges = [0, *[x for pair in removed for x in pair], len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), [{"start": a, "end": b} for a, b in removed]


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           parts: int | None = None) -> DataFrame:
    """``docs`` with two columns in place of the text: ``kept``, its UTF-8
    bytes without those covered by a 50-byte string that also starts in a
    document with a smaller id, and ``removed``, the longest stretches that
    went, as byte positions.

    Ids are integers; a missing one counts as larger than all others, and rows
    that share an id are not held against each other.  Null texts are empty.
    Other columns named ``kept`` and ``removed`` are replaced.  ``parts``, by
    default the session's shuffle partitions, must grow with the data."""
    spark = docs.sparkSession
    ship_package(spark)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key, data = F.coalesce(F.col(doc_id).cast("bigint"), F.lit(LAST)), F.col(text).cast("binary")
    found = (_send_windows(docs.select(key.alias("id"), data.alias("text")), parts)
             .groupBy("part").applyInArrow(_match_windows, "_id bigint, removed binary")
             .groupBy("_id").agg(F.collect_list("removed").alias("removed")))

    @F.arrow_udf("binary")
    def squeezed(texts: pa.Array) -> pa.Array:
        return pa.array([_squeeze(t.as_py() or b"") for t in texts], pa.binary())

    # Texts cross the network once, compressed.
    rows = docs.withColumns({"_key": key, "_text": squeezed(data)}).drop(text, "kept", "removed")
    joined = rows.join(found, F.col("_key") == F.col("_id"), "left").drop("_key", "_id")
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([*joined.drop("_text", "removed").schema, T.StructField("kept", T.BinaryType()),
                           T.StructField("removed", T.ArrayType(span))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rest = [_without(_unsqueeze(t.as_py()), b"".join(s.as_py() or []))
                    for t, s in zip(batch["_text"], batch["removed"])]
            columns = [batch[name] for name in schema.names[:-2]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([r[0] for r in rest], pa.binary()), pa.array([r[1] for r in rest], kind)],
                names=schema.names)

    return joined.mapInArrow(cut, schema)
