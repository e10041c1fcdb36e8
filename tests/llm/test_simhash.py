import random
import re

import numpy as np
import xxhash

from stagecraft.llm.simhash import components, deduplicated, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(prints, ids, radius=3):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min(ids[j] for j in range(len(ids)) if group[j] == g) for g in group]


def test_components_equal_brute_force(make):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(25)]
    prints = [0, 2**64 - 1, 0] + centres
    for c in centres:  # clouds of up to 8 flipped bits, so that chains of links arise
        prints += [c ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 8))}) for _ in range(30)]
    ids = rng.sample(range(10**6), len(prints))
    rows = list(zip(ids, np.array(prints, np.uint64).view(np.int64).tolist()))
    got = {r.fingerprint: r.component for r in components(make(rows, "doc_id long, fingerprint long")).collect()}
    assert [got[p] for _, p in rows] == plain_components(prints, ids)


def test_documents(make):
    rng = random.Random(6)
    base = [" ".join(rng.choice(["Ab", "é", "c,", *map(str, range(50))]) for _ in range(rng.choice([1, 2, 3, 300]))) for _ in range(30)]
    texts = base + [t + " end" for t in base] + [base[3].upper(), base[3].replace(" ", "\n "), None, "", " \t", "x"]
    rows = [(i + 5, t, "extra") for i, t in enumerate(texts)] + [(5, texts[0], "extra")]
    docs = make(rows, "doc_id long, text string, fingerprint string")
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    want = sorted(zip([r[0] for r in rows], [f"{p:016x}" for p in prints], plain_components(prints, [r[0] for r in rows])))
    assert sorted(map(tuple, near_duplicates(docs).collect())) == want
    kept = deduplicated(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in want})


def test_rows_without_ids_and_empty_tables(make):
    docs = make([(None, "a b c d"), (None, "a b c d"), (None, "entirely other words here")], "doc_id long, text string")
    assert deduplicated(docs).count() == 2
    assert near_duplicates(docs).count() == 3
    assert near_duplicates(docs.limit(0)).count() == 0
