"""Stretches of words that repeat with a period, and texts without the repeats.

A run is a longest stretch of consecutive words that repeats with a period q:
words q apart are equal.  Short periods are found by comparing each word with
the one q places on.  For longer ones, a scale t looks for periods from 2t to
4t: of every t neighbouring word t-grams the one with the smallest hash is
kept (a minimizer).  Inside a run the choice repeats at the distance of the
period, so pairs of equal minimizers that far apart are where runs can be, and
each pair is extended word by word.

Where t-grams themselves repeat with a period of at most t/2, minimizers would
pair up by the square of the run's length.  There only the ends of the shorter
run are used, and the runs that lie across two touching ones of the same period
are read off their ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.session import ship_package

#: Shortest run, in words.
LEAST = 12
#: Words of the shortest minimizers; twice as many is the first period that they look for.
FIRST_SCALE = 16
#: Bytes of text whose words are held at once, unless a single text is longer.
SLICE = 1 << 22

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = left * np.uint64(0xC2B2AE3D27D4EB4F) + right
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _scan_lags(ids: np.ndarray, lags: range) -> list[np.ndarray]:
    """Runs of each period in ``lags``, as rows of start, length and period."""
    # A run has at least six pairs of equal words, whatever its period.
    six = ids
    for k in range(1, LEAST // 2):
        six = _join(six[:-1], ids[k:])
    found = []
    for lag in lags:
        if lag >= len(six):
            break
        same = np.flatnonzero(six[lag:] == six[:-lag])
        if len(same):
            cut = np.flatnonzero(np.diff(same) > 1)
            first, last = same[np.append(0, cut + 1)], same[np.append(cut, len(same) - 1)]
            length = last - first + LEAST // 2 + lag
            found.append(np.stack([first, length, np.full(len(first), lag)], 1)[length >= max(LEAST, 2 * lag)])
    return found


def _equal_stretch(ids: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` whose words equal those ``lag`` on."""
    end, step = at, 256
    while len(ahead := ids[end + lag:end + lag + step]):
        differ = ids[end:end + len(ahead)] != ahead
        if differ.any():
            end += int(differ.argmax())
            break
        end, step = end + len(ahead), step * 2
    start, step = at, 256
    while start:
        low = max(0, start - step)
        differ = (ids[low:start] != ids[low + lag:start + lag])[::-1]
        if differ.any():
            start -= int(differ.argmax())
            break
        start, step = low, step * 2
    return start, end


def _primitive(runs: np.ndarray) -> np.ndarray:
    """One row for each stretch, with its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(1))] if len(runs) else runs


def _across(ids: np.ndarray, left: np.ndarray, right: np.ndarray, lags: tuple[int, int]) -> list[tuple[int, int, int]]:
    """Runs across two touching runs of one period and equal words, whose own
    period lies in ``lags``."""
    (a, a_length, period), (b, b_length, _) = left.tolist(), right.tolist()
    a_end, b_end = a + a_length, b + b_length
    near = max(a, a_end - 2 * period + 1)
    text, part = ids[near:a_end].tobytes(), ids[b:b + period].tobytes()
    at = text.find(part)
    while at > 0 and at % 8:
        at = text.find(part, at + 1)
    if at < 0:
        return []
    lag = b - near - at // 8
    lag = np.arange(lag + max(0, -(-(lags[0] - lag) // period)) * period, min(lags[1], a_length + b_length), period)
    start, end = np.maximum(a, b - lag), np.minimum(a_end, b_end - lag)
    found = []
    for q, s, e in np.stack([lag, start, end], 1)[end - start >= lag].tolist():
        if s == b - q == a or e == a_end == b_end - q:  # both runs begin or end alike, so more may be equal
            s, e = _equal_stretch(ids, s, q)
        found.append((s, e - s + q, q))
    return found


def _scan_scale(ids: np.ndarray, grams: np.ndarray, size: int, known: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of periods from ``2 * size`` to under ``4 * size``.  ``grams``
    holds a hash of the ``size`` words from each place on, ``known`` all runs
    of shorter periods."""
    short = known[(known[:, 2] <= size // 2) & (known[:, 1] >= size) & (known[:, 0] + known[:, 1] <= len(ids))]
    found = []
    by_period = short[np.lexsort((short[:, 0], short[:, 2]))]
    touching = (by_period[1:, 2] == by_period[:-1, 2]) & (by_period[1:, 0] <= by_period[:-1, 0] + by_period[:-1, 1])
    for k in np.flatnonzero(touching):
        found += _across(ids, by_period[k], by_period[k + 1], (2 * size, 4 * size))

    places = np.uint64((1 << int(len(grams)).bit_length()) - 1)
    least = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < size and len(least) > width:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    chosen = (least & places).astype(np.int64)
    chosen = chosen[np.append(True, chosen[1:] != chosen[:-1])]
    ends = short[:, 0] + short[:, 1] - size
    inside = np.zeros(len(grams) + 1, dtype=np.int32)
    np.add.at(inside, short[:, 0], 1)
    np.add.at(inside, ends + 1, -1)
    chosen = np.unique(np.concatenate([chosen[np.cumsum(inside)[chosen] == 0], short[:, 0], ends]))

    order = np.argsort(grams[chosen], kind="stable")
    place, gram = chosen[order], grams[chosen[order]]
    pairs, k = [], 1
    while k < len(place):
        lag = place[k:] - place[:-k]
        near = (gram[k:] == gram[:-k]) & (lag < 4 * size)
        if not near.any():
            break
        near &= lag >= 2 * size
        pairs.append(np.stack([lag[near], place[:-k][near]], 1))
        k += 1
    if not pairs:
        return found
    lag, at = np.unique(np.concatenate(pairs), axis=0).T
    # The equal stretch is at least twice as long as a minimizer, so it goes on by half of one on either side.
    before, after = np.maximum(at - size // 2, 0), at + size // 2
    last = len(grams) - 1
    on = ((grams[before] == grams[np.minimum(before + lag, last)])
          | (grams[np.minimum(after, last)] == grams[np.minimum(after + lag, last)]))
    done = (0, 0)
    for q, i in zip(lag[on].tolist(), at[on].tolist()):
        if done[0] == q and i < done[1]:
            continue
        start, end = _equal_stretch(ids, i, q)
        done = (q, end)
        if end - start >= q:
            found.append((start, end - start + q, q))
    return found


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text, given as numbers of its words, as rows of start,
    length and period, by start, then period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    # Words get even numbers, and an odd one between texts keeps runs from crossing them.
    ids = np.concatenate([part for n, i in enumerate(order) for part in (texts[i] << 1, [2 * n + 1])])
    ids = ids.astype(np.int64).view(np.uint64)
    runs = _primitive(np.concatenate([np.zeros((0, 3), np.int64), *_scan_lags(ids, range(1, 2 * FIRST_SCALE))]))
    grams, width, size = ids, 1, FIRST_SCALE
    while (long := int((lengths >= 4 * size).sum())):
        ids = ids[:starts[long]]
        while width < size:
            grams = grams[:starts[long]]
            grams, width = _join(grams[:-width], grams[width:]), width * 2
        grams = grams[:len(ids) - size + 1]
        if found := _scan_scale(ids, grams, size, runs):
            runs = _primitive(np.concatenate([runs, np.array(found, dtype=np.int64)]))
        size *= 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], starts)
    out = [runs[:0]] * len(texts)
    for n, i in enumerate(order):
        if cuts[n] < cuts[n + 1]:
            out[i] = runs[cuts[n]:cuts[n + 1]] - [starts[n], 0, 0]
    return out


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not len(runs):
        return words
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
    np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(inside[:-1]) == 0)]


def _runs_and_rest(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    runs, rest = [], []

    def work(held: list[list[bytes]]) -> None:
        # Words are split at blanks, tabs and line ends only, as bytes.split does.
        found = find_runs([np.fromiter(map(hash, words), np.int64, len(words)) for words in held])
        runs.extend(found)
        rest.extend(b" ".join(without_repeats(words, f)) for words, f in zip(held, found))

    held, size = [], 0
    for text in texts.cast(pa.binary()):
        text = text.as_py() or b""
        if held and size + len(text) > SLICE:
            work(held)
            held, size = [], 0
        held.append(text.split())
        size += len(text)
    if held:
        work(held)
    rows = np.concatenate([np.zeros((0, 3), np.int64), *runs])
    parts = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], ["start", "length", "period"])
    ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
    return pa.ListArray.from_arrays(ends, parts), pa.array(rest, pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs``, the periodic runs of the text's words, and
    ``collapsed``, the words left when every run keeps its first period only,
    joined by single blanks.

    ``start`` counts words from 0.  A null or empty text has no runs and an
    empty ``collapsed``; other columns with these two names are replaced."""
    ship_package(docs.sparkSession)
    rows = docs.withColumn("collapsed", F.col(text)).drop("runs")
    schema = T.StructType([*rows.schema, T.StructField("runs", RUNS)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, rest = _runs_and_rest(batch["collapsed"])
            columns = [rest if name == "collapsed" else batch[name] for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*columns, runs], names=schema.names)

    return rows.mapInArrow(find, schema)
