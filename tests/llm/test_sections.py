import random

from tokenizers import Tokenizer

from stagecraft.llm.sections import section_tokens
from stagecraft.llm.tokenizer import tokenizer_json


def expected(whole, text, cuts):
    """Counts from the library's own offsets, byte by byte."""
    text = text or ""
    edges = [0, *sorted({c for c in cuts if 0 < c < len(text)}), len(text)]
    limits = [len(text[:e].encode()) for e in edges]
    counts, at = [0] * (len(edges) - 1), 0
    for token in whole.encode(text, add_special_tokens=False).tokens:
        held = [sum(a <= b < z for b in range(at, at + len(token))) for a, z in zip(limits, limits[1:])]
        counts[held.index(max(held))] += 1
        at += len(token)
    return [(k, a, z, n) for k, (a, z, n) in enumerate(zip(edges, edges[1:], counts))]


def test_counts_equal_plain_attribution(make):
    whole = Tokenizer.from_str(tokenizer_json())
    rng = random.Random(8)
    texts = ["", None, "\n", "\n\n\n  a", "one\ntwo\n", "été — ☃☃\n日本", "word" * 9, "a <|endoftext|>\nb"] + ["".join(rng.choice(["the ", "\n", "é", "  ", "ing", "☃", "\n\n", "<|endoftext|>"]) for _ in range(50)) for _ in range(40)]
    rows = [(i, t, rng.sample(range(-2, 60), 6) if i % 5 else None) for i, t in enumerate(texts)]
    docs = make([(i, t, sorted(c) if c else c, "x") for i, t, c in rows], "doc_id long, text string, cuts array<int>, n_tokens string")
    for column in (None, "cuts"):
        got = {}
        for r in section_tokens(docs, column).collect():
            got.setdefault(r.doc_id, []).append((r.section, r.start, r.stop, r.n_tokens))
        for i, t, c in rows:
            cuts = (c or []) if column else [k + 1 for k, x in enumerate(t or "") if x == "\n"]
            assert sorted(got[i]) == expected(whole, t, cuts), t
    assert section_tokens(docs.limit(0)).count() == 0
