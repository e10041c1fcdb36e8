"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into words by the pattern of the tokenizer file's pre-tokenizer.
The bytes of a word are a doubly linked list of symbols, and an agenda (a
priority queue) holds the merges of neighbours by their rank. The best merge is
taken until none is left; entries whose symbols have changed since they were
queued are stale and skipped. Decoding joins the byte strings of the vocabulary.

Each task merges a distinct word once and remembers its ids.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tokenizer import AS_TEXT, PRINTABLE, tokenizer_json
from .words import BLOCK_BYTES, blocks

#: What byte-level BPE takes as one word: contractions, then letters, digits or signs with a space before, and white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SLICE = 1 << 18  # characters that are cut into words at once
REMEMBERED = 1 << 19  # distinct words that a task remembers
REMEMBERED_LENGTH = 64  # characters of the longest of them
NONE = -1
PLACES = 32  # low bits of an agenda entry, which hold the place in the word; the merge's rank stands above them


class Vocabulary(dict):
    """Maps words to their ids as 32-bit integers; words not met before are merged on the way."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        plain = model["type"] == "BPE" and before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        if not plain or spec.get("normalizer") or any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")):
            raise ValueError("a byte-level BPE tokenizer without normalizer, prefix space or dropout is needed")
        added = {token["content"]: token for token in spec.get("added_tokens", [])}
        if any(token[flag] for token in added.values() for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take in their surroundings are not supported")
        byte_of = {chr(b): b for b in PRINTABLE} | {chr(code): b for b, code in AS_TEXT.items()}
        ids = model["vocab"]
        self.raw = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        self.symbols = {raw[0]: i for i, raw in self.raw.items() if len(raw) == 1}
        if len(self.symbols) != 256:
            raise ValueError("the vocabulary must hold every byte")
        self.raw |= {token["id"]: content.encode() for content, token in added.items()}
        self.added = {content: token["id"] for content, token in added.items()}
        # The longest of those that start at the same place counts.
        self.apart = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        self.rank = {(left, right): rank << PLACES for rank, (left, right, _) in enumerate(merges)}
        self.result = [result for _, _, result in merges]

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.merged(word.encode())).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def merged(self, word: bytes) -> list[int]:
        """The ids of one word: merges by rank, the leftmost of equals first."""
        symbols = [self.symbols[byte] for byte in word]
        before, after = list(range(-1, len(word) - 1)), [*range(1, len(word)), NONE]
        rank_of = self.rank.get
        agenda = [rank + at for at, rank in enumerate(map(rank_of, zip(symbols, symbols[1:]))) if rank is not None]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            rank, at = entry >> PLACES, entry & (1 << PLACES) - 1
            gone = after[at]
            if gone == NONE or rank_of((symbols[at], symbols[gone])) != rank << PLACES:
                continue  # stale
            symbols[at], symbols[gone] = self.result[rank], NONE
            after[at] = following = after[gone]
            after[gone] = NONE
            if following != NONE:
                before[following] = at
                if (new := rank_of((symbols[at], symbols[following]))) is not None:
                    heappush(agenda, new + at)
            if (first := before[at]) != NONE and (new := rank_of((symbols[first], symbols[at]))) is not None:
                heappush(agenda, new + first)
        return [symbol for symbol in symbols if symbol != NONE]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as 32-bit integers. Strings of added tokens get the token's own id."""
        if self.apart is None:
            return b"".join(self.slices(text))
        out = []
        for k, part in enumerate(self.apart.split(text)):
            out += [array("I", [self.added[part]]).tobytes()] if k % 2 else self.slices(part)
        return b"".join(out)

    def slices(self, text: str) -> Iterator[bytes]:
        """The ids of a text without added tokens, some words at a time."""
        start, size = 0, SLICE
        while start < len(text):
            stop = min(start + size, len(text))
            words = WORD.findall(text, start, stop)
            if stop < len(text):
                words.pop()  # it may go on after the slice
                if not words:
                    size *= 2
                    continue
            yield b"".join(map(self.__getitem__, words))
            start, size = start + sum(map(len, words)), SLICE

    def decode(self, ids: bytes) -> str:
        """The text that ids spell. Bytes that form no character become U+FFFD."""
        return b"".join(map(self.raw.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def _replaced(rows: DataFrame, old: str, value: Column, into: str, kind: T.DataType, arrow: pa.DataType, tokenizer: str | None, convert: Callable[[Vocabulary, pa.Array], list]) -> DataFrame:
    """The rows with the column `old` replaced by `into`, which `convert` computes from blocks of `value`."""
    source = tokenizer_json(tokenizer)
    kept = [name for name in rows.columns if name.lower() not in (old.lower(), into.lower())]
    rows = rows.select(*(F.col(f"`{name}`").alias(f"c{k}") for k, name in enumerate(kept)), value.alias("value"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("value", kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(source)
        for block in blocks(batches, "value", BLOCK_BYTES):
            values = pa.array(convert(vocabulary, block.column("value")), arrow)
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], values], block.schema.names)

    return rows.mapInArrow(run, schema).toDF(*kept, into)


def encoded(docs: DataFrame, text: str = "text", into: str = "tokens", tokenizer: str | None = None) -> DataFrame:
    """`docs` with its text column replaced by token ids: little-endian unsigned 32-bit integers in one binary value.

    The ids are those of the `tokenizers` library without special tokens added
    around the text; a special token's own string in a text gives that token. A
    null or empty text has no ids. Rows that repeat are encoded each, all other
    columns stay, and a column named like `into` is replaced.
    """
    convert = lambda vocabulary, texts: [vocabulary.encode(x) if x else b"" for x in texts.to_pylist()]
    return _replaced(docs, text, F.col(f"`{text}`"), into, T.BinaryType(), pa.binary(), tokenizer, convert)


def decoded(rows: DataFrame, tokens: str = "tokens", into: str = "text", tokenizer: str | None = None) -> DataFrame:
    """`rows` with token ids, as `encoded` writes them, replaced by the text that they spell; null ids spell an empty text."""
    convert = lambda vocabulary, ids: [vocabulary.decode(x) if x else "" for x in ids.to_pylist()]
    return _replaced(rows, tokens, F.col(f"`{tokens}`"), into, T.StringType(), pa.string(), tokenizer, convert)


def document_tokens(spark, data_dir: str) -> DataFrame:
    """Every whole document encoded and decoded again: its number of tokens and digests of its ids and of the decoded text."""
    rows = encoded(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    facts = (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256")
    return decoded(rows.select("doc_id", *facts, "tokens")).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
