import random
import re
from collections import Counter

from stagecraft.llm.repeats import levels, without_repeats


def expected(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {p for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for p in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    return out


def test_levels_at_most_double():
    assert levels(35) == [9, 18, 35]
    assert levels(5) == [5]


def test_equals_brute_force(make):
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "Of", "é x", "a.", *map(str, range(60))])
    text = lambda n: [word() for _ in range(n)]
    shared = text(60)
    texts = [" ".join(text(rng.choice([0, 5, 34, 80, 300]))) for _ in range(40)]
    for cut in (35, 36, 50, 60, 34):  # passages that several documents share
        texts += ["\n".join(text(20) + shared[:cut] + text(9)), " ".join(text(3) + shared[-cut:])]
    texts += ["again and " * 90, "x " * 35, "x " * 36, None, None, "", " \t\n", texts[5], texts[6] + " edited"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[7], "x"), (None, texts[8], None)]
    texts += [texts[7], texts[8]]
    for window in (35, 20, 4):
        got = without_repeats(make(rows, "doc_id long, text string, kept string"), window).collect()
        want = sorted(zip((-1 if r[0] is None else r[0] for r in rows), expected(texts, window), strict=True))
        assert sorted((-1 if r.doc_id is None else r.doc_id, (r.n_words, r.n_removed, r.kept)) for r in got) == want


def test_empty_table(make):
    assert without_repeats(make([], "doc_id long, text string", 1)).collect() == []
