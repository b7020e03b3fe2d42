import random
import re

from pagemill.llm import ngram_join


def groups(rows):
    """Components by comparing all pairs of sets."""
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(5, len(words))
        sets[key] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
    label = {k: k for k in sets}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {k: (len(sets[k]), label[k]) for k in sets}


def copies(seed):
    """Texts with near copies on both sides of the limit, chains of ever more
    changed copies, and a passage that most texts share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = " ".join(word() for _ in range(40))
    rows = []
    for _ in range(25):
        text = [word() for _ in range(rng.choice([4, 6, 12, 40, 150]))]
        if rng.random() < 0.7:
            text.insert(rng.randrange(len(text)), passage)
        for _ in range(rng.choice([1, 2, 8])):
            rows.append(" ".join(text))
            text = " ".join(text).split(" ")
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                text[rng.randrange(len(text))] = rng.choice([word(), word().upper()])
    return rows


def test_tree_agrees_with_plain_overlap():
    rng = random.Random(9)
    import numpy as np
    base = [rng.randrange(1 << 62) for _ in range(60)]
    sets = [np.unique(np.array(rng.sample(base, rng.randrange(30, 60)) + [rng.randrange(1 << 62) for _ in range(
        rng.randrange(8))], dtype=np.uint64)) for _ in range(200)]
    for one in sets[:40]:
        like = [i for i, x in enumerate(sets)
                if 100 * len(set(x) & set(one)) >= 80 * len(set(x) | set(one))]
        for i, (low, high) in enumerate(ngram_join.overlaps(one, sets)):
            shared = len(set(sets[i]) & set(one))
            assert low == high == shared if i in like else low <= shared <= high


def test_words_are_hashed_alike_wherever_they_stand():
    long = "Word\x0b" + "y" * 70_000 + " word " + "z " * 60_000 + "WORD"
    hashes = ngram_join.word_hashes(long)
    assert len(hashes) == len(long.split()) and hashes[0] == hashes[2] == hashes[-1]
    assert len({int(h) for h in hashes}) == 3
