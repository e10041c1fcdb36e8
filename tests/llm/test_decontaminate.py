import random
import re

import pytest

from stagecraft.llm.decontaminate import decontaminated, with_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for key, item in items:
        w = words(item)
        k = min(window, len(w))
        for s in range(len(w) - k + 1 if w else 0):
            for p in range(len(own) - k + 1):
                if own[p : p + k] == w[s : s + k]:
                    hit |= set(range(p, p + k))
                    found.add(str(key))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("part_chars", [1 << 20, 60])
def test_matches_equal_brute_force(make, part_chars):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "B", "é", "d1", "x-y", "İ"]) for _ in range(n))
    items = [(i, text(rng.randint(1, 12))) for i in range(12)] + [(40, ""), (41, None), (3, "a a a a"), (42, "!?")]
    docs = [(i, text(rng.choice([0, 3, 40, 200])), "kept") for i in range(40)] + [(100, None, None), (101, "", "x"), (102, "A! b", "x")]
    docs += [(103, items[5][1] + "\n" + items[6][1], "x")] * 2
    found = with_matches(make(docs, "doc_id long, text string, n_hit string"), make(items, "item_id long, text string"), 5, part_chars=part_chars)
    rows = found.collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.matches.n_words, r.matches.n_hit, r.matches["items"]) == expected(r.text, items, 5), r.text
        if r.matches.n_hit:
            m, own = r.matches, words(r.text)
            passage = own[m.longest_at : m.longest_at + m.longest]
            assert any(str(k) == m.longest_item and " ".join(passage) in " ".join(words(t)) for k, t in items)


def test_affected_documents_go_and_columns_stay(make):
    items = make([(1, "one two three four five six seven eight nine ten eleven")], "item_id long, text string")
    docs = make([(1, "say ONE two, three four five six seven eight nine ten!", 7), (2, "one two three", None), (3, None, 1)], "doc_id long, text string, matches int")
    kept = decontaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert decontaminated(docs, items.limit(0)).count() == 3
    assert decontaminated(docs.limit(0), items).count() == 0


def test_repeated_words_and_shared_sentences(make):
    sentence = "one two three four five six seven eight nine ten eleven"
    items = make([(k, f"{sentence} item {k}") for k in range(3000)] + [(9000, "0 " * 60)], "item_id long, text string")
    docs = make([(1, "0 " * 300_000), (2, f"{sentence}. " * 5000), (3, "0 " * 9)], "doc_id long, text string")
    rows = {r.doc_id: r.matches for r in with_matches(docs, items).collect()}
    assert (rows[1].n_hit, rows[1]["items"], rows[1].longest, rows[1].longest_at) == (300_000, ["9000"], 60, 0)
    assert (rows[2].n_hit, rows[2]["items"], rows[2].longest) == (55_000, sorted(map(str, range(3000))), 11)
    assert rows[3].n_hit == 0


def test_documents_repeat_an_item_to_different_lengths(make):
    own = [f"w{k}" for k in range(30)]
    docs = make([(1, " ".join(own)), (2, "x " + " ".join(own[:12])), (3, " ".join(own[5:20])), (4, " ".join(own[:9]))], "doc_id long, text string").coalesce(1)
    rows = with_matches(docs, make([(7, " ".join(own))], "item_id long, text string")).collect()
    found = {r.doc_id: (r.matches.n_hit, r.matches["items"], r.matches.longest, r.matches.longest_item, r.matches.longest_at) for r in rows}
    assert found == {1: (30, ["7"], 30, "7", 0), 2: (12, ["7"], 12, "7", 1), 3: (15, ["7"], 15, "7", 0), 4: (0, [], 0, None, None)}
