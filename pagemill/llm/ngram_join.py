"""Joins documents whose sets of word n-grams are nearly equal.

With all sets in one order, rare n-grams first, two that are similar enough
share an n-gram among their first few, and only those are matched across
documents.  Candidates are then stored by hash, as paths of a prefix tree, and
compared with a set in one walk: sets with a common beginning share the overlap
counted so far.  Where the overlap itself is not needed, a branch is left as
soon as too few n-grams remain for the similarity.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.llm.bitmap import BITS, build_bitmap, in_bitmap
from pagemill.operators.graph import connected_components
from pagemill.session import ship_package, stage

WORDS = 5
#: Similar sets share at least this percentage of their union.
PERCENT = 80
#: An n-gram in so many documents is common and comes last in the order.
COMMON = 16
#: N-grams that a task packs at a time.
PACKED = 1 << 22
#: Ranges that n-grams are counted in, at least; within one, 32 bits tell them apart.
RANGES = 256
#: Bits in a bitmap of n-grams at most; 128 MB.
MOST_BITS = 1 << 30
#: Sets that are compared with one other set in one task.
CHUNK = 512

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BLOCK = 1 << 16
_POWERS = np.cumprod(np.full(_BLOCK, _BASE, dtype=np.uint64))
_INVERSE = np.cumprod(np.full(_BLOCK, np.uint64(pow(int(_BASE), -1, 1 << 64)), dtype=np.uint64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z in lower case."""
    data = text.encode("utf-8", "surrogatepass").lower()
    found, start = [], 0
    while start < len(data):
        end = min(len(data), start + _BLOCK)
        if end < len(data):  # end the block between words; a longer word is hashed alone
            cut = max(data.rfind(c, start, end) for c in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c"))
            if cut < 0:
                nexts = np.flatnonzero(_SPACE[np.frombuffer(data, np.uint8, offset=start)])
                end = start + int(nexts[0]) if len(nexts) else len(data)
                found.append(np.array([int.from_bytes(blake2b(
                    data[start:end], digest_size=8).digest(), "little")], dtype=np.uint64))
                start = end + 1
                continue
            end = cut + 1
        raw = np.frombuffer(data, np.uint8, end - start, start)
        edges = np.flatnonzero(np.diff(~_SPACE[raw], prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        if len(first):
            # A sum over the word of byte * base ** place, moved to place 0.
            sums = np.concatenate([[np.uint64(0)], np.cumsum((raw + np.uint64(1)) * _POWERS[:len(raw)])])
            found.append(_mix((sums[last] - sums[first]) * _INVERSE[first]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def ngram_set(text: str | None) -> np.ndarray:
    """The distinct n-grams of a text as sorted 64-bit hashes; a text of
    fewer words has its whole sequence as the only one."""
    words = word_hashes(text or "")
    n = min(WORDS, len(words))
    if n == 0:
        return words
    grams = np.full(len(words) - n + 1, np.uint64(n))
    for i in range(n):
        grams = _mix(grams * np.uint64(0xC2B2AE3D27D4EB4F) + words[i:len(words) - n + 1 + i])
    return np.unique(grams)


def short(grams: np.ndarray) -> np.ndarray:
    """The 40 bits of each hash that n-grams are counted by."""
    return grams >> np.uint64(24)


def in_order(grams: np.ndarray, shared: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, int]:
    """``grams`` in the global order, and how many lead that no other
    document holds.  Bitmaps decide how common each is, so all sets agree."""
    rank = sum(in_bitmap(bits, place_of(short(grams), 8 * len(bits))).astype(np.int8) for bits in (shared, common))
    return grams[np.argsort(rank, kind="stable")], int((rank == 0).sum())


def set_id(grams: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(_mix(grams * np.uint64(3) + np.uint64(len(grams)))) >> np.uint64(1))


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *[len(r) for r in rows]])
    values = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def _common_ngrams(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the n-grams that two or more documents hold, and of those
    that ``COMMON`` or more hold.

    Tasks sort their n-grams into ranges and send each range as one packed
    row, in which an n-gram occurs once per document, ``COMMON`` times at
    most, so a passage of very many documents weighs no more."""
    parts = max(RANGES, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    edges = np.linspace(0, 1 << 40, parts + 1).astype(np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for text in (t for batch in batches for t in batch["text"]):
            held.append(short(ngram_set(text.as_py())))
            size += len(held[-1])
            if size >= PACKED:
                yield pack(held)
                held, size = [], 0
        if size:
            yield pack(held)

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, times = np.unique(np.concatenate(held), return_counts=True)
        grams = np.repeat(grams, np.minimum(times, COMMON))
        cuts = np.searchsorted(grams, edges)
        found = [i for i in range(parts) if cuts[i] < cuts[i + 1]]
        rows = [(grams[cuts[i]:cuts[i + 1]] - edges[i]).astype(np.uint32).tobytes() for i in found]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(rows, pa.binary())], ["part", "grams"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        grams, times = np.unique(np.frombuffer(b"".join(rows["grams"]), dtype=np.uint32), return_counts=True)
        held = [grams[times > 1], grams[times >= COMMON]]
        return pd.DataFrame({"part": rows["part"].iloc[0], "common": [False, True], "n": [len(x) for x in held],
                             "grams": [x.tobytes() for x in held]})

    counted = stage(texts.select("text").mapInArrow(deal, "part int, grams binary")
                    .groupBy("part").applyInPandas(count, "part int, common boolean, n bigint, grams binary"))
    sizes = {r["common"]: r["n"] for r in counted.groupBy("common").agg(F.sum("n").alias("n")).collect()}

    def bitmap(common: bool) -> np.ndarray:
        """Every task sets the bits of its ranges; a range fills consecutive bytes, as places are the leading bits."""
        bits = bitmap_bits(sizes.get(common, 0))

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, grams in (row for b in batches for row in zip(b["part"].to_pylist(), b["grams"])):
                place = place_of(np.frombuffer(grams.as_py(), dtype=np.uint32) + edges[part], bits)
                if len(place):
                    first = int(place[0]) // 8
                    marks = np.zeros(8 * (int(place[-1]) // 8 + 1 - first), dtype=bool)
                    marks[place - np.uint64(8 * first)] = True
                    yield pa.RecordBatch.from_pydict({"first": [first], "bits": [np.packbits(marks, bitorder="little").tobytes()]})

        out = np.zeros(bits // 8, dtype=np.uint8)
        marked = counted.where(F.col("common") == common).select("part", "grams").mapInArrow(mark, "first bigint, bits binary")
        for row in marked.toLocalIterator():
            out[row["first"]:row["first"] + len(row["bits"])] |= np.frombuffer(bytes(row["bits"]), dtype=np.uint8)
        return out

    return bitmap(False), bitmap(True)


def bitmap_bits(n: int) -> int:
    """Bits in a bitmap of ``n`` n-grams: a power of two of which they set
    half at most, within limits.  In a full bitmap every n-gram would count
    as shared, and far more sets would be matched."""
    return min(MOST_BITS, max(BITS, 1 << (2 * n - 1).bit_length())) if n else BITS


def place_of(grams: np.ndarray, bits: int) -> np.ndarray:
    """Where n-grams, shortened to 40 bits, stand in a bitmap."""
    return grams >> np.uint64(41 - bits.bit_length())


def overlaps(one: np.ndarray, others: list[np.ndarray], exact: bool = False) -> np.ndarray:
    """Bounds (low, high) of how many n-grams each of ``others`` shares with
    ``one``.  They are equal, unless a link was ruled out and ``exact`` is
    off; then low is 0.

    The sets are walked in the order of their prefix tree.  ``missed`` counts,
    for every depth of the current branch, the n-grams that ``one`` lacks."""
    wanted = np.sort(one)
    keys = [x.astype(">u8").tobytes() for x in others]
    branch, missed, found = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros((len(others), 2), np.int64)
    for i in sorted(range(len(others)), key=keys.__getitem__):
        own = others[i]
        # Similar sets overlap in at least PERCENT / (100 + PERCENT) of their summed sizes.
        spare = len(own) - -(-PERCENT * (len(own) + len(one)) // (100 + PERCENT))
        depth = min(len(branch), len(own))
        differs = branch[:depth] != own[:depth]
        depth = int(differs.argmax()) if differs.any() else depth
        if missed[depth] > spare and not exact:
            branch, missed = branch[:depth], missed[:depth + 1]
            found[i] = 0, len(own) - missed[depth]
            continue
        rest = own[depth:]
        place = np.minimum(np.searchsorted(wanted, rest), len(wanted) - 1)
        branch = own
        missed = np.concatenate([missed[:depth + 1], missed[depth] + np.cumsum(wanted[place] != rest)])
        found[i] = len(own) - missed[-1]
    return found


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) with their overlap, as bounds ``low`` and ``high``,
    and whether they are ``linked``."""
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    dealt = pairs.join(sizes, "a").select("a", "b", F.pmod(F.xxhash64("b"), "chunks").alias("chunk"))
    rows = dealt.unionByName(dealt.select("a", F.col("a").alias("b"), "chunk").distinct())
    parts = max(1, -(-pairs.count() // CHUNK))
    rows = (rows.join(sets.select(F.col("set").alias("b"), "grams"), "b")
            .withColumn("part", F.pmod(F.xxhash64("a", "chunk"), F.lit(parts))))

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (a, _), own in rows.groupby(["a", "chunk"]):
            arrays = [np.frombuffer(x, dtype=np.uint64) for x in own["grams"]]
            ids = own["b"].to_numpy()
            first = int((ids == a).argmax())
            bounds = overlaps(arrays[first], arrays, exact=True)
            sizes = np.array([len(x) for x in arrays])
            linked = (100 + PERCENT) * bounds[:, 0] >= PERCENT * (sizes + sizes[first])
            out.append(pd.DataFrame({"a": a, "b": ids, "low": bounds[:, 0], "high": bounds[:, 1],
                                     "linked": linked})[ids != a])
        return pd.concat(out)

    return rows.groupBy("part").applyInPandas(walk, "a bigint, b bigint, low bigint, high bigint, linked boolean")


def _link_groups(rest: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between sets of different groups that were compared with one
    set ``a``, as edges.  The sets of ``a`` are dealt into chunks and every
    two chunks meet in one task, so pairs are never written out as rows; of
    the links between two groups one is enough."""
    chunk = F.pmod(F.xxhash64("set"), "chunks").cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda k: F.struct(F.least(k, "chunk").alias("i"), F.greatest(k, "chunk").alias("j")))
    parts = max(1, -(-rest.count() // CHUNK))
    rows = (rest.withColumn("chunk", chunk).withColumn("meet", F.explode(meets))
            .withColumn("part", F.pmod(F.xxhash64("a", "meet"), F.lit(parts)))
            .select("part", "a", "meet.i", "meet.j", "set", "group", "high", "extra")
            .join(sets, "set"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, own in rows.groupby(["a", "i", "j"]):
            arrays = [np.frombuffer(x, dtype=np.uint64) for x in own["grams"]]
            sizes = np.array([len(x) for x in arrays])
            ids, group, high, extra = (own[c].to_numpy().copy() for c in ("set", "group", "high", "extra"))
            for x in range(len(ids) - 1):
                most = np.minimum(np.minimum(high[x], high) + np.minimum(extra[x], extra), np.minimum(sizes[x], sizes))
                near = (group != group[x]) & ((100 + PERCENT) * most >= PERCENT * (sizes[x] + sizes))
                near = x + 1 + np.flatnonzero(near[x + 1:])
                if len(near):
                    shared = overlaps(arrays[x], [arrays[y] for y in near])[:, 0]
                    for y in near[(100 + PERCENT) * shared >= PERCENT * (sizes[x] + sizes[near])]:
                        if group[y] != group[x]:
                            out.append((ids[x], ids[y]))
                            group[group == group[y]] = group[x]
        return pd.DataFrame(out, columns=["src", "dst"], dtype="int64")

    return rows.groupBy("part").applyInPandas(link, "src bigint, dst bigint")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``n_shingles`` (size of its set)
    and ``component_id``, the smallest key reachable over links.

    Documents link when their sets share at least ``PERCENT`` of their union.
    Null texts and texts without words have no set, link with nothing and are
    their own component.  Repeated keys keep their rows; a null key cannot
    name a component but links others.  Other columns are ignored."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    context = docs.sparkSession.sparkContext
    bitmaps = context.broadcast(_common_ngrams(texts))

    @F.arrow_udf("struct<n:bigint,own:bigint,set:bigint,lead:array<bigint>>")
    def describe(text: pa.Array) -> pa.Array:
        sizes, owns, ids, leads = [], [], [], []
        for t in text:
            grams = ngram_set(t.as_py())
            ordered, alone = in_order(grams, *bitmaps.value)
            sizes.append(len(grams))
            owns.append(alone)
            ids.append(set_id(grams) if len(grams) else None)
            # Similar sets share one of their first n - ceil(PERCENT % of n) + 1 n-grams; unique ones match nothing.
            leads.append(ordered[alone:len(grams) - -(-PERCENT * len(grams) // 100) + 1])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(owns, pa.int64()),
                                           pa.array(ids, pa.int64()), _lists(leads)], ["n", "own", "set", "lead"])

    described = stage(texts.select("key", describe("text").alias("d")).select("key", "d.*"))
    bitmaps.destroy()  # else the driver keeps them for as long as the session refers to the plan
    leads = stage(described.where(F.size("lead") > 0).select("set", "n", "own", F.explode("lead").alias("gram")).distinct())
    groups = _link_sets(texts, leads, context)
    members = described.join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    named = members.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("key").alias("component_id"))
    return (members.join(named, "group", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "key").alias("component_id")))


def _link_sets(texts: DataFrame, leads: DataFrame, context) -> DataFrame:
    """``set`` and ``group`` of all sets that are similar to another.

    First every set is compared with one other for each leading n-gram they
    share, the one that has the fewest n-grams of its own, which joins most
    groups of copies.  Then all sets that met the same one and are not yet in
    one group are compared.  Pairs whose sizes and known overlaps rule a link
    out are skipped."""
    first = leads.groupBy("gram").agg(F.min(F.struct("own", "set", "n")).alias("a"), F.count("*").alias("sets"))
    shared = stage(leads.join(first.where(F.col("sets") > 1), "gram").drop("sets"))

    def possible(n: Column, own: Column, m: Column, other_own: Column) -> Column:
        return (100 + PERCENT) * F.least(n - own, m - other_own) >= PERCENT * (n + m)

    stars = stage(shared.where((F.col("set") != F.col("a.set"))
                               & possible(F.col("n"), F.col("own"), F.col("a.n"), F.col("a.own")))
                  .select(F.col("a.set").alias("a"), F.col("set").alias("b")).distinct())
    involved = shared.select("set").distinct()
    wanted = context.broadcast(build_bitmap(involved, F.col("set")))

    schema = pa.schema([("set", pa.int64()), ("grams", pa.binary())])

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for text in (t for batch in batches for t in batch["text"]):
            grams = ngram_set(text.as_py())
            name = set_id(grams) if len(grams) else 0
            if len(grams) and in_bitmap(wanted.value, np.array([name], dtype=np.uint64))[0]:
                held.append({"set": name, "grams": grams.tobytes()})
                if len(held) == CHUNK:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held = []
        yield pa.RecordBatch.from_pylist(held, schema)

    sets = stage(texts.select("text").mapInArrow(load, "set bigint, grams binary")
                 .groupBy("set").agg(F.first("grams").alias("grams")))
    wanted.destroy()
    compared = stage(_compare(stars, sets))
    links = compared.where("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    groups = connected_components(links)
    # What two sets share lies in the one their n-gram was compared with, or is among the n-grams that neither it
    # nor only one document holds (``extra``).
    is_first = F.col("set") == F.col("a")
    placed = stage(
        shared.withColumn("a", F.col("a.set")).drop("gram").distinct()
        .join(groups.select(F.col("node").alias("set"), "label"), "set", "left")
        .join(compared.select("a", F.col("b").alias("set"), "low", "high"), ["a", "set"], "left")
        .select("a", "set", F.coalesce("label", "set").alias("group"),
                F.when(is_first, F.col("n")).otherwise(F.least("high", F.col("n") - F.col("own"))).alias("high"),
                F.when(is_first, F.lit(0)).otherwise(F.col("n") - F.col("own") - F.coalesce("low", F.lit(0)))
                .alias("extra")))
    mixed = (placed.groupBy("a").agg(F.min("group").alias("first"), F.max("group").alias("last"),
                                     F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
             .where("first < last").select("a", "chunks"))
    rest = stage(placed.join(mixed, "a"))
    if not rest.isEmpty():
        groups = connected_components(links.unionByName(_link_groups(rest, sets)))
    return groups.select(F.col("node").alias("set"), F.col("label").alias("group"))
