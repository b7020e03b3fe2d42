"""Removes personal data and the words that would give it away.

Addresses, numbers and cards are found by their form.  A word near one of
them can reveal it too, if the corpus hardly uses that word elsewhere.  For a
word t and a protected entity e that occur together, the bits of uncertainty
about e that remain once t is known are -log2 of the share of the texts with t
that have it near e.  The share is smoothed, so a word seen once is judged too,
but more mildly than one seen often.  Words that leave less than a threshold
are generalised, and those that leave almost none are removed, wherever they
occur.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate, islice
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.llm.bitmap import BITS, build_bitmap
from pagemill.llm.secret_scan import blob_id
from pagemill.session import ship_package, stage, stage_table

KINDS = ["email", "ip", "card", "phone", "term"]
SPAN = "struct<start:int,rank:int,kind:string,end:int>"
NEAR = "struct<entity:bigint,term:string>"
PLACE = "struct<term:string,start:int,end:int>"
#: Words of at least ``LONG`` letters on either side of an entity that are weighed, with all shorter ones among them.
WINDOW, LONG = 5, 4
#: Words on either side that are weighed at most, where nearly all are short.
MOST = 4 * WINDOW
#: Texts added to those that have a word near an entity, and to those that have it elsewhere.
PRIOR = 0.25
#: Remaining bits up to which a word is generalised, and up to which it is removed.
GENERALISE_BITS, REMOVE_BITS = 0.5, 0.1
#: Words whose numbers of texts a task gathers before it sends them on.
MOST_COUNTED = 1 << 20
#: The bits of a hash that make a number of 0 or more.
PLACES = (1 << 63) - 1

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++){3,}+")
_NUMBER = re.compile(r"[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_]{2,}")


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_NUMBER.findall(text))


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of every address, number and card.

    Matches of one kind do not overlap and are sought from the left; one that
    fails its check is dropped.  Every kind is sought in one pass, so the time
    grows with the length of the text alone."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((start, 0, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    for run in _DOTTED.finditer(text):
        numbers = list(_NUMBER.finditer(text, run.start(), run.end()))
        for i in range(0, len(numbers) - 3, 4):
            four = numbers[i:i + 4]
            if all(len(n[0].lstrip("0")) <= 3 and int(n[0][-3:]) <= 255 for n in four):
                found.append((four[0].start(), 1, four[3].end()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def outside(entities: list[tuple[int, int, int]]) -> Callable[[re.Match], bool]:
    """Tells whether a match overlaps none of the sorted ``entities``."""
    starts, ends = [e[0] for e in entities], list(accumulate((e[2] for e in entities), max))

    def free(word: re.Match) -> bool:
        before = bisect_left(starts, word.end())
        return not before or ends[before - 1] <= word.start()
    return free


def _words_before(text: str, end: int) -> Iterator[re.Match]:
    """The words before ``end``, the nearest first, as far as they are asked for."""
    step, last = 100, end
    while True:
        start = max(0, end - step)
        words = list(_WORD.finditer(text, start, end))
        if start and words and words[0].start() == start:
            del words[0]  # it may begin earlier
        yield from (w for w in reversed(words) if w.start() < last)
        if not start:
            return
        last = words[0].start() if words else last
        step *= 2


def words_near(text: str, entities: list[tuple[int, int, int]]) -> list[dict]:
    """Each (entity, word) pair of the words within ``WINDOW`` long words of
    an entity, and ``MOST`` words at all, once."""
    pairs, free = set(), outside(entities)
    for start, _, end in entities:
        entity = crc32(text[start:end].lower().encode("utf-8", "replace"))
        for words in (_words_before(text, start), _WORD.finditer(text, end)):
            long = 0
            for word in islice(words, MOST):
                if free(word):
                    pairs.add((entity, word[0].lower()))
                long += len(word[0]) >= LONG
                if long == WINDOW:
                    break
    return [{"entity": entity, "term": term} for entity, term in sorted(pairs)]


def find_personal(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``entities`` (spans in code points, end exclusive),
    ``near`` (words by them) and ``blob`` (the same for equal texts); columns
    of these names are replaced.  A null or empty text has neither entities
    nor words."""
    ship_package(docs.sparkSession)
    span = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
    near = pa.struct([("entity", pa.int64()), ("term", pa.string())])

    @F.arrow_udf(f"struct<entities:array<{SPAN}>,near:array<{NEAR}>>")
    def find(text: pa.Array) -> pa.Array:
        rows = []
        for t in text:
            t = t.as_py() or ""
            found = find_entities(t)
            rows.append({"entities": [{"start": s, "rank": k, "kind": KINDS[k], "end": e} for s, k, e in found],
                         "near": words_near(t, found) if found else []})
        return pa.array(rows, pa.struct([("entities", pa.list_(span)), ("near", pa.list_(near))]))

    return (docs.withColumn("_found", find(F.col(text)))
            .withColumns({"entities": F.col("_found.entities"), "near": F.col("_found.near"),
                          "blob": blob_id(F.col(text))}).drop("_found"))


def _chooser(terms: DataFrame) -> Callable[[str], set[str]]:
    """A function for tasks that gives the words of a text that may be among
    ``terms``, as they are written there."""
    bits = terms.sparkSession.sparkContext.broadcast(
        build_bitmap(terms.select("term"), F.crc32(F.encode("term", "UTF-8"))).tobytes())

    def choose(text: str) -> set[str]:
        held = bits.value
        places = ((w, crc32(w.lower().encode("utf-8", "replace")) % BITS) for w in set(_WORD.findall(text)))
        return {w for w, place in places if held[place >> 3] >> (place & 7) & 1}
    return choose


def _uses(together: DataFrame, corpus: DataFrame) -> DataFrame:
    """How many different texts hold each ``term`` of ``together``.

    A text that occurs once is counted within its task, so a task sends one
    number for each word.  Only texts that may be repeated send their words
    themselves, which are then counted once for all copies."""
    choose = _chooser(together)
    copies = (corpus.groupBy(F.xxhash64("blob").bitwiseAND(F.lit(PLACES)).alias("place"))
              .agg(F.count("*").alias("n")).where(F.col("n") > 1))
    repeated = corpus.sparkSession.sparkContext.broadcast(build_bitmap(copies, F.col("place")).tobytes())

    def rows(terms: list[str], uses: list[int], blobs: list[str | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(uses, pa.int64()),
                                           pa.array(blobs, pa.string())], names=["terms", "uses", "blob"])

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, uses, sent = repeated.value, Counter(), set()
        for batch in batches:
            copied = []
            for place, blob, text in zip(batch["place"].to_pylist(), batch["blob"].to_pylist(), batch["text"]):
                if blob in sent:
                    continue
                terms = {w.lower() for w in choose(text.as_py() or "")}
                if bits[place % BITS >> 3] >> (place & 7) & 1:
                    sent.add(blob)
                    copied.append((" ".join(sorted(terms)), blob))
                else:
                    uses.update(terms)
            yield rows([terms for terms, _ in copied], [1] * len(copied), [blob for _, blob in copied])
            if len(uses) > MOST_COUNTED:
                yield rows(list(uses), list(uses.values()), [None] * len(uses))
                uses.clear()
        yield rows(list(uses), list(uses.values()), [None] * len(uses))

    counted = (corpus.withColumn("place", F.xxhash64("blob").bitwiseAND(F.lit(PLACES)))
               .mapInArrow(count_texts, "terms string, uses bigint, blob string")
               .groupBy("blob", "terms").agg(F.sum("uses").alias("uses"))
               .withColumn("uses", F.when(F.col("blob").isNull(), F.col("uses")).otherwise(1)))
    return (counted.select(F.explode(F.split("terms", " ")).alias("term"), "uses")
            .groupBy("term").agg(F.sum("uses").alias("uses")))


def disclosing_terms(found: DataFrame, corpus: DataFrame, text: str = "text",
                     most_bits: float = GENERALISE_BITS) -> DataFrame:
    """``term`` and the ``bits`` of uncertainty it leaves about the entity it
    discloses most, for terms that leave at most ``most_bits``.

    Terms near entities are counted over all of ``found``, their uses over all
    of ``corpus``; equal texts count once."""
    near = found.where(F.size("near") > 0).select("blob", "near").dropDuplicates(["blob"])
    together = stage(near.select(F.explode("near").alias("n")).groupBy("n.entity", "n.term")
                     .agg(F.count("*").alias("together")).groupBy("term").agg(F.max("together").alias("together")))
    uses = _uses(together, corpus.select(blob_id(F.col(text)).alias("blob"), F.col(text).alias("text")))
    left = F.greatest(F.lit(0.0), F.log2((F.col("uses") + 2 * PRIOR) / (F.col("together") + PRIOR)))
    return together.join(uses, "term").select("term", left.alias("bits")).where(F.col("bits") <= most_bits)


def add_disclosing_spans(found: DataFrame, terms: DataFrame, corpus: DataFrame, text: str = "text") -> DataFrame:
    """``found`` with ``spans``: its entities and every place of a disclosing
    word outside them, sorted by start, and ``removed``, the starts of those
    words that are to be removed rather than generalised.

    The places are sought in ``corpus``, which holds the texts of ``found``.
    ``near`` and ``blob`` are dropped."""
    terms = stage(terms)
    choose = _chooser(terms)
    place = pa.struct([("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf(f"array<{PLACE}>")
    def places(text: pa.Array) -> pa.Array:
        rows = []
        for t in text:
            t = t.as_py() or ""
            words = choose(t)
            free = outside(find_entities(t)) if words else None
            rows.append([{"term": m[0].lower(), "start": m.start(), "end": m.end()}
                         for m in _WORD.finditer(t) if m[0] in words and free(m)] if words else [])
        return pa.array(rows, pa.list_(place))

    word = F.struct(F.col("p.start").alias("start"), F.lit(len(KINDS) - 1).alias("rank"),
                    F.lit(KINDS[-1]).alias("kind"), F.col("p.end").alias("end"))
    told = stage_table(corpus.select(blob_id(F.col(text)).alias("_blob"), F.explode(places(F.col(text))).alias("p"))
            .join(terms.select(F.col("term").alias("_term"), F.col("bits").alias("_bits")),
                  F.col("p.term") == F.col("_term"))
            .groupBy("_blob").agg(F.collect_set(word).alias("_words"),
                                  F.collect_set(F.when(F.col("_bits") <= REMOVE_BITS, F.col("p.start"))).alias("_gone")))
    return (found.join(told, F.col("blob") == F.col("_blob"), "left")
            .withColumns({"spans": F.sort_array(F.concat("entities", F.coalesce(
                              "_words", F.array().cast(f"array<{SPAN}>")))),
                          "removed": F.coalesce("_gone", F.array().cast("array<int>"))})
            .drop("_blob", "_words", "_gone", "near", "blob"))


def redact(text: Column, spans: Column, removed: Column) -> Column:
    """``text`` with entities and words replaced by ``[kind]`` or removed."""
    @F.pandas_udf("string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, all_spans, all_removed in batches:
            yield pd.Series([_cut(*row) for row in zip(texts, all_spans, all_removed)], dtype=object)
    return cut(text, spans, removed)


def _cut(text: str | None, spans: np.ndarray, removed: np.ndarray) -> str | None:
    if text is None:
        return None
    out, at, gone = [], 0, set(removed)
    for span in spans:
        if span["start"] >= at:
            out += [text[at:span["start"]], "" if span["kind"] == "term" and span["start"] in gone
                    else f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join(out) + text[at:]


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``, ``removed`` and the cleaned ``sanitised`` text.

    Columns of these names are replaced.  A null text stays null and an empty
    one empty.  Repeated rows are cleaned alike."""
    found = find_personal(docs, text)
    spans = add_disclosing_spans(found, disclosing_terms(found, docs, text), docs, text).drop("entities")
    return spans.withColumn("sanitised", redact(F.col(text), F.col("spans"), F.col("removed")))
