import random

from stagecraft.llm import planted
from stagecraft.llm.secrets import REDACTED, findings, labelled_by_form, redacted, with_secrets

HEX, CAPS = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def corpus(seed, n=400):
    """Texts with made-up credentials and harmless look-alikes, and which is which."""
    rng = random.Random(seed)
    key = lambda letters, size: "".join(rng.choice(letters) for _ in range(size))
    prose = lambda: " ".join(rng.choice(["the", "river", "Runs", "under", "old", "stone", "bridges", "daily"]) for _ in range(12))
    rows, secrets = [], {}
    for i in range(n):
        kind = i % 5
        value = [f"AKIA{key(CAPS, 16)}", key(HEX, 20) + "7", str(rng.randrange(4 * 10**15, 5 * 10**15)), "RiverBridgesStone4", ""][kind]
        rows.append((i, f"{prose()} é {'password=' if kind == 1 else ''}{value} {prose()}", f"src{i % 3}"))
        secrets[i] = [value] if kind < 2 else []
    return rows, secrets


def test_held_out_findings(make):
    schema = "doc_id long, text string, source string"
    train, truth = corpus(1)
    found = findings(make(train, schema))
    labelled = found.sparkSession.createDataFrame([(r.doc_id, r.start, r.value, r.before, r.after, r.joint, r.path, int(r.value in truth[r.doc_id])) for r in found.collect()], "doc_id long, start long, value string, before string, after string, joint string, path string, secret int")
    rows, truth = corpus(2)
    got = {r.doc_id: [s.value for s in r.secrets if s.secret] for r in with_secrets(make(rows, schema), labelled).collect()}
    assert sum(got[i] == truth[i] for i in truth) > 0.98 * len(truth)


def test_redaction_without_labels(make):
    rows, truth = corpus(3)
    rows += [(1000, None, None), (1001, "", "x"), (1002, "plain words only", None), (1002, "plain words only", None)]
    docs = make([(*r, 1) for r in rows], "doc_id long, text string, source string, secrets int")
    out = redacted(docs)
    assert out.columns == docs.columns
    wanted = [(i, t.replace(truth[i][0], REDACTED) if truth.get(i) else t) for i, t, _ in rows]
    got = [(r.doc_id, r.text) for r in out.collect()]
    wrong = set(map(str, got)) ^ set(map(str, wanted))
    assert len(got) == len(rows) and len(wrong) <= 4
    assert redacted(docs.limit(0)).count() == 0
    assert {r.secret for r in labelled_by_form(findings(docs)).collect()} == {0, 1}


def test_assigned_values_are_taken_whole(make):
    """Short, all-letter and punctuated passwords, all made up for the test."""
    rows, _ = corpus(4)
    texts = ["set password=hunter2 now", 'with password="Tr0ub4dor&3" it', "so passwd='two words!' é", "my Password=sunshine, then", '{"api_key": "a.b#c@d"}', "token=x"]
    wanted = ["hunter2", "Tr0ub4dor&3", "two words!", "sunshine", "a.b#c@d", "x"]
    docs = make(rows + [(1000 + i, text, "src1") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in redacted(docs).where("doc_id >= 1000").collect()}
    assert got == {1000 + i: text.replace(value, REDACTED) if value != "x" else f"token={REDACTED}" for i, (text, value) in enumerate(zip(texts, wanted))}


def test_copies_of_a_finding_do_not_push_others_out(make):
    rows, truth = corpus(5)
    card = "4" * 16  # made up for the test
    copies = [(1000 + i, f"paid by {card} today", "src1") for i in range(40000)]
    out = with_secrets(make(rows + copies, "doc_id long, text string, source string"), max_labels=60).where("doc_id < 1000").collect()
    assert sum([s.value for s in r.secrets if s.secret] == truth[r.doc_id] for r in out) > 0.9 * len(truth)


def test_kinds_that_the_corpus_does_not_label(make, monkeypatch):
    """Credentials of a format left out of training, and hashes and checksums among prose; all made up for the test."""
    monkeypatch.setattr(planted, "CREDENTIALS", [c for c in planted.CREDENTIALS if c[0] not in ("sk_live_", "npm_")])
    rng = random.Random(7)
    key = lambda letters, size: "".join(rng.choice(letters) for _ in range(size))
    kinds = {
        "paid with sk_live_{} since May": (planted.ALNUM, 24, True),
        "published by npm_{} today": (planted.ALNUM, 36, True),
        "the key {} opens it": (planted.LOWER, 32, True),
        "fixed in commit {} last week": (HEX, 40, False),
        "the archive has sha256 {} and": (HEX, 64, False),
        "see {} for the old state": (HEX, 40, False),
    }
    rows, _ = corpus(6)
    texts = [(1000 + i, form.format(key(letters, size)), secret) for i, (form, (letters, size, secret)) in enumerate(list(kinds.items()) * 20)]
    docs = make(rows + [(i, text, "src1") for i, text, _ in texts], "doc_id long, text string, source string")
    got = {r.doc_id: any(s.secret for s in r.secrets) for r in with_secrets(docs).where("doc_id >= 1000").collect()}
    for k, form in enumerate(kinds):
        assert sum(got[i] == secret for i, _, secret in texts[k :: len(kinds)]) >= 18, form
