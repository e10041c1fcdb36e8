import hashlib
import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from stagecraft.llm import bpe
from stagecraft.llm.tokenizer import tokenizer_json

ODD = ["", None, " ", "a", "it's  fine!'ll ", "  x  ", "tab\t\n new\r\n\r\n  line ", "12 a1b2 3.14%%%", "日本語 テキスト — “q” ☃", "a\x1c b \x85 c", "don't 'S 's", "x<|endoftext|>", "!<|endoftext|>  <|endoftext|>y", "<|endoftext|", "�\u0000", "Ünïcode" * 9, "a" * 3000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(tokenizer_json())


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(tokenizer_json())


def same(vocabulary, library, text):
    ids = vocabulary.encode(text)
    expected = library.encode(text, add_special_tokens=False).ids
    return np.frombuffer(ids, "<u4").tolist() == expected and vocabulary.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_random_texts_encode_and_decode_as_the_library_does(vocabulary, library):
    rng = random.Random(1)
    chars = " '\t\n.!x sAé 　1\x1c–<|>ßЖ語🙂́"
    for text in [x or "" for x in ODD] + ["".join(rng.choice(chars) for _ in range(rng.randint(0, 60))) for _ in range(3000)]:
        assert same(vocabulary, library, text), repr(text)


def test_slices_and_forgetting_change_nothing(vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "SLICE", 7)
    monkeypatch.setattr(bpe, "REMEMBERED", 5)
    for text in ["one two  three\n\n four's " * 20, "a" * 100 + " b" * 50, " " * 40 + "x"]:
        assert same(vocabulary, library, text)


def test_ids_that_form_no_character_decode_as_in_the_library(vocabulary, library):
    ids = [vocabulary.symbols[byte] for byte in b"a\xe2\x82b\xff\xf0\x9f\x99c"]
    assert vocabulary.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_other_kinds_of_tokenizers_are_refused():
    spec = json.loads(tokenizer_json())
    with pytest.raises(ValueError, match="normalizer"):
        bpe.Vocabulary(json.dumps(spec | {"normalizer": {"type": "Lowercase"}}))


def test_tables_keep_all_rows_and_other_columns(make, library):
    rows = [(k, text, f"t{k}", b"old") for k, text in enumerate(ODD)] + [(None, "a b", None, None), (1, None, "t1", None)]
    docs = make(rows, "id int, text string, `a.b` string, tokens binary")
    out = bpe.encoded(docs)
    assert out.columns == ["id", "a.b", "tokens"]
    expected = sorted((str(i), np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()) for i, text, _, _ in rows)
    assert sorted((str(r.id), bytes(r.tokens)) for r in out.collect()) == expected
    back = sorted((str(r.id), r.text) for r in bpe.decoded(out).collect())
    assert back == sorted((str(i), text or "") for i, text, _, _ in rows)
    assert bpe.encoded(docs.limit(0)).count() == 0
    assert bpe.decoded(make([(1, None)], "id int, tokens binary")).first().text == ""


def test_digests_of_documents(spark, small, library):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()}
    rows = bpe.document_tokens(spark, small).collect()
    assert len(rows) == len(docs)
    for row in rows:
        ids = library.encode(docs[row.doc_id], add_special_tokens=False).ids
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), digest, hashlib.sha256(docs[row.doc_id].encode()).hexdigest())
