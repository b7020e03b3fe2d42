"""Quality rules: a threshold table compiled into one projection.

Every measure is a built-in expression over the whole text, and every rule a
row of ``RULES`` that bounds one measure, so changing the filter means
changing the table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.llm.text import SPACE_CHARS, count_chars, let, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "was", "with", "as", "on", "it", "be", "by", "this",
    "are", "from", "at", "or", "der", "die", "das", "und", "ist", "von", "den", "mit", "zu", "nicht", "im",
    "ein", "eine", "auf", "des", "le", "la", "les", "de", "et", "un", "une", "en", "que", "qui", "pour", "dans",
    "du", "par", "el", "los", "las", "y", "del", "una", "con", "para", "se", "no", "su",
]


class Rule(NamedTuple):
    """A text fails when ``measure`` is below ``low`` or above ``high``."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


BASE_RULES = [
    Rule("too_few_words", "n_words", low=20),
    Rule("repeated_passages", "repeat_percent", high=30),
]
RULES = [
    Rule("word_length", "mean_word_chars", low=2, high=15),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("stop_words", "stop_word_share", low=0.05),
    Rule("duplicate_lines", "dup_line_share", high=0.4),
    Rule("stutter", "stutter_share", high=0.2),
]


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found twice or more.

    Windows are compared by 64-bit hash.  Only texts that hold some window
    twice pay for sorting the windows to find where the copies lie."""
    hashes = F.when(F.size(tokens) > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(tokens) - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice(tokens, i, WINDOW))))

    def covered(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(placed, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"])))
        return F.aggregate(
            starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
            lambda a: a["n"])

    return F.coalesce(let(hashes, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g))), F.lit(0))


def duplicate_lines(text: Column) -> Column:
    """(lines with a word, those equal to an earlier one) as a struct."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACE_CHARS, "")) > 0)
    return let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))


def _failed(rules: list[Rule]) -> Column:
    """The names of the rules a row breaks, in table order."""
    def broken(rule: Rule) -> Column:
        value = F.col(rule.measure)
        tests = ([value < rule.low] if rule.low is not None else []) + (
            [value > rule.high] if rule.high is not None else [])
        return F.when(tests[0] if len(tests) == 1 else tests[0] | tests[1], F.lit(rule.name))
    return F.array_compact(F.array(*[broken(r) for r in rules]))


def apply_rules(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES,
                base_rules: list[Rule] = BASE_RULES) -> DataFrame:
    """``docs`` with its quality measures, ``failed_rules`` and ``kept``.

    Columns that already carry one of these names are replaced.  A null or
    empty text has no words and so fails the word count; ratios over zero
    words or lines are 0.  Each row is judged alone, so repeated rows get
    equal verdicts."""
    whole = F.coalesce(F.col(text), F.lit(""))
    per_word = lambda x: F.coalesce(x / F.nullif(F.col("n_words"), F.lit(0)), F.lit(0.0))
    stop = [F.lit(w) for w in STOP_WORDS]
    measured = (
        docs.withColumn("_words", words(whole))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": (F.length(whole) - count_chars(whole, SPACE_CHARS)).cast("long"),
            "n_symbols": count_chars(whole, SYMBOLS).cast("long"),
            "_lines": duplicate_lines(whole),
            "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
            "_stop": F.size(F.filter("_words", lambda w: F.lower(w).isin(*stop))),
            "_again": F.size(F.filter("_words", lambda w, i: F.coalesce(w == F.get("_words", i - 1), F.lit(False)))),
        })
        .withColumns({
            "n_dup_lines": F.col("_lines.dup").cast("long"),
            "repeat_percent": per_word(100 * F.col("n_repeat_words")),
            "mean_word_chars": per_word(F.col("word_chars")),
            "symbols_per_word": per_word(F.col("n_symbols")),
            "stop_word_share": per_word(F.col("_stop")),
            "stutter_share": per_word(F.col("_again")),
            "dup_line_share": F.coalesce(F.col("_lines.dup") / F.nullif(F.col("_lines.n"), F.lit(0)), F.lit(0.0)),
        }))
    return (measured
            .withColumns({"base_failed": F.size(_failed(base_rules)) > 0,
                          "failed_rules": _failed(base_rules + rules)})
            .withColumn("kept", F.size("failed_rules") == 0)
            .drop("_words", "_lines", "_stop", "_again"))
