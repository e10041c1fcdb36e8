import random

import numpy as np
import pyarrow as pa
import sentencepiece

from stagecraft.llm.pieces import Pieces, decoded, encoded, model_bytes, skips

TEXTS = ["", None, " ", "  a  b ", "It's a test.\n\tTabs\r\n", "été ☃ 日本語 𝔘 \x00", "thonener " * 5, "=" * 70, "a" * 40, "1234 ==  -- "]


def random_texts(n):
    rng = random.Random(9)
    return ["".join(rng.choice(["th", "er", "ing", " ", "  ", "é", "ß", "☃", "A", "\n", "ou", ".", "12"]) for _ in range(rng.randint(1, 60))) for _ in range(n)]


def test_without_dropout_equals_the_library():
    library = sentencepiece.SentencePieceProcessor(model_proto=model_bytes())
    texts = TEXTS + random_texts(1500)
    ids, at = Pieces(model_bytes()).encode(pa.array(texts, pa.string()), np.zeros(len(texts), np.uint64), 0.0)
    for k, text in enumerate(texts):
        assert ids[at[k] : at[k + 1]].tolist() == library.encode(text or ""), repr(text)


def test_dropout_varies_and_decodes(make):
    texts = TEXTS + ["a ▁ mark ▁▁"] + random_texts(200) + ["thousands of other words here"] * 20
    docs = make([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", None)], "doc_id long, text string, pieces string")
    rows = encoded(docs, 0.2, seed=1).collect()
    assert all(r.lossless for r in rows) and len(rows) == len(texts) + 1
    assert sorted(map(str, rows)) == sorted(map(str, encoded(docs.repartition(5), 0.2, seed=1).collect()))
    ways = {tuple(r.pieces) for r in rows if r.doc_id is not None and texts[r.doc_id] == texts[-1]}
    assert len(ways) > 15
    assert sum(len(r.pieces) for r in rows) > sum(len(r.pieces) for r in encoded(docs, 0.0).collect())
    back = {r.doc_id: r.text for r in decoded(encoded(docs, 0.5, seed=7)).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)} | {None: "no id"}
    assert encoded(docs.limit(0)).count() == 0


def test_each_occurrence_is_cut_on_its_own():
    pieces, n = Pieces(model_bytes()), 20000
    plain, _ = pieces.encode(pa.array(["in"]), np.zeros(1, np.uint64), 0.0)
    assert len(plain) == 1  # two merges: "i" with "n", then the space with "in"; or the space with "i" first
    for word, least in (("in", 3), ("thousands", 50), ("thousands" * 3, 1000)):
        ids, at = pieces.encode(pa.array([" ".join([word] * n)]), np.array([5], np.uint64), 0.1)
        starts = np.flatnonzero([pieces.raw[pieces.first[i]] == 0x20 for i in ids])
        assert len(starts) == n
        assert len({tuple(x.tolist()) for x in np.split(ids, starts[1:])}) >= least


def test_skips_are_independent():
    drawn = skips(np.random.default_rng(1).integers(0, 2**63, 200_000).astype(np.uint64), np.full(200_000, 8), 0.1)
    bits = (drawn[:, None] >> np.arange(21, dtype=np.uint64) & np.uint64(1)).astype(float)
    assert not (drawn >> np.uint64(21)).any() and abs(bits.mean(axis=0) - 0.1).max() < 0.004
    assert abs(np.corrcoef(bits.T) - np.eye(21)).max() < 0.015
