import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stagecraft.llm.tokenfiles import packed, read_tokens, token_file_digests, tokens_at, unpacked, write_tokens
from stagecraft.llm.tokenizer import Encoder, tokenizer_json
from stagecraft.llm.words import text_buffer

ODD = ["", None, " ", "a", "it's  fine!'ll ", "x  y  z", "　 é é  b", "tab\t\n new\r\n\r\n  line ", "12 a1b2 3.14%%% <|endoftext|> <|endoftext|>", "日本語 テキスト — “q” ☃", "a\x1c b \x85 c", "  x", "don't 'S 's", "ÀÉ ×÷ µª", "x<|endoftext|>", "!<|endoftext|>y", "ends in <|endo", "ftext|> begins"]


@pytest.fixture(scope="module")
def encode():
    whole = Tokenizer.from_str(tokenizer_json())
    return lambda text: whole.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_whole_texts(encode):
    import pyarrow as pa

    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(" '\t\n.!x sAé 　1\x1c–") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    ids, at = Encoder(tokenizer_json()).ids(*text_buffer(pa.array(texts, pa.string())))
    for k, text in enumerate(texts):
        assert ids[at[k] : at[k + 1]].tolist() == encode(text), repr(text)


def test_any_range_is_read_directly():
    rng = np.random.default_rng(2)
    ids = rng.choice([3, 255, 256, 65535, 65536, 2**31], 5000)
    levels = packed(ids)
    for start, stop in [(0, 5000), (0, 0), (4999, 5000), *np.sort(rng.integers(0, 5000, (200, 2)), axis=1).tolist()]:
        assert unpacked(levels, start, stop).tolist() == ids[start:stop].tolist()


def test_files_round_trip_in_order_of_ids(spark, make, encode, tmp_path):
    docs = [(3 * i + 1, text, 0) for i, text in enumerate(ODD * 3)] + [(None, "no id", 1), (4, "same id", 2)]
    path = os.path.join(tmp_path, "tokens")
    write_tokens(make(docs, "doc_id long, text string, start int"), path)
    rows = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
    want = sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] or ""))
    assert [(r.id, r.tokens) for r in rows] == [(d[0], encode(d[1]) + [0]) for d in want]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    asked = make([(28, 0), (28, 5), (28, 900), (999, 0), (28, 5)], "doc_id long, place long", 1)
    own = encode(docs[9][1])
    got = sorted(((r.doc_id, r.place, r.token) for r in tokens_at(spark, path, asked).collect()), key=str)
    assert got == sorted([(28, 0, own[0]), (28, 5, own[5]), (28, 5, own[5]), (28, 900, None), (999, 0, None)], key=str)


def test_checksums_of_documents(spark, small, encode):
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect())
    start = 0
    for row, (id, text) in zip(sorted(token_file_digests(spark, small).collect(), key=lambda r: r.start), docs, strict=True):
        ids = np.array(encode(text) + [0], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, make, tmp_path):
    write_tokens(make([], "doc_id long, text string", 1), f"{tmp_path}/none")
    assert read_tokens(spark, f"{tmp_path}/none").count() == 0
