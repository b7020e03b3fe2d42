import random

from pyspark.sql import functions as F

from pagemill.llm import chat

#: Made-up texts that imitate the marks of the format.
HOSTILE = ["\\", "<|", "<|end|>", "\\<|turn|>", "<\\|text|>", "a<", "|>", "", None, "\n", "<<|next|>", "\\\\|", "é😀"]


def conversations():
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "<|end|>", None]), rng.choice(HOSTILE))
            for c in range(40) for t in range(rng.randrange(1, 9))]
    return rows + [(99, None, "user", "x"), (99, None, "user", "x"), (None, 1, "assistant", "no key")]


def test_conversations_read_back_unchanged(spark):
    rows = conversations()
    turns = spark.createDataFrame([(*r, "extra") for r in rows],
                                  "conv_id int, turn int, role string, text string, formatted string")
    got = chat.format_conversations(turns)
    assert got.columns == ["conv_id", "formatted", "segments"]
    read = got.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                      chat.loss_text(F.col("segments")).alias("loss"), "formatted").collect()
    assert {r["conv_id"] for r in read} == {r[0] for r in rows}
    for r in read:
        own = sorted(((-1 if t is None else t), role or "", text or "") for c, t, role, text in rows if c == r["conv_id"])
        assert [(t["role"], t["text"]) for t in r["turns"]] == [x[1:] for x in own]
        assert r["loss"] == "".join(text for _, role, text in own if role == "assistant")
        merged = 1 + sum(a[1] != b[1] for a, b in zip(own, own[1:]))
        assert r["formatted"].count(chat.TURN) == r["formatted"].count(chat.END) == merged


def test_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert chat.format_conversations(empty).count() == 0
