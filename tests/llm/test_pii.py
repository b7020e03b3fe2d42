import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pagemill.llm import pii, queries


def spans(text):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(m.start(), 0, m.end()) for m in
             re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = digits(m)
        total = sum(sum(map(int, str(int(x) * (1 + i % 2)))) for i, x in enumerate(reversed(d)))
        if 14 <= len(d) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 10 <= len(digits(m)) <= 15]
    return sorted(found)


def test_spans_are_counted_by_kind(spark):
    spans = F.from_json(F.lit('[{"rank":0},{"rank":2},{"rank":4},{"rank":2}]'), f"array<{pii.SPAN}>")
    got = spark.range(1).select(queries._span_columns(spans, pii.KINDS[:4])).first()
    assert (got["n_email"], got["n_ip"], got["n_card"], got["n_phone"]) == (1, 0, 2, 0)


def plain_terms(texts):
    """Words that disclose an entity, counted over the different texts one by one."""
    near, uses = Counter(), Counter()
    for text in set(texts):
        found = spans(text)
        words = [m for m in re.finditer(r"[^\W_]{2,}", text)]
        free = lambda m: all(m.end() <= s or m.start() >= e for s, _, e in found)
        pairs = set()
        for start, _, end in found:
            sides = ([m for m in words if m.end() <= start][::-1], [m for m in words if m.start() >= end])
            for side in sides:
                long = 0
                for m in side[:pii.MOST]:
                    pairs |= {(text[start:end].lower(), m[0].lower())} if free(m) else set()
                    long += len(m[0]) >= pii.LONG
                    if long == pii.WINDOW:
                        break
        near.update(pairs)
        uses.update({m[0].lower() for m in words})
    together = {}
    for (_, term), n in near.items():
        together[term] = max(n, together.get(term, 0))
    return {t for t, n in together.items()
            if math.log2((uses[t] + 2 * pii.PRIOR) / (n + pii.PRIOR)) <= pii.GENERALISE_BITS}


def test_window_counts_words_not_characters():
    text = f"theology {'a' * 150} {'b' * 150} user@mail.example.org {'c' * 300} harvest"
    terms = {p["term"] for p in pii.words_near(text, pii.find_entities(text))}
    assert terms == {"theology", "a" * 150, "b" * 150, "c" * 300, "harvest"}
