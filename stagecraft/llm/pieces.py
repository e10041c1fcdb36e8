"""SentencePiece BPE with seeded merge-dropout, and its exact inverse.

BPE keeps an agenda of candidate merges of neighbouring pieces and takes the
best until none is left. Here each candidate is skipped with a given
probability, by a hash keyed with the seed, the document and the word's place in
it, so every occurrence of a word is cut on its own, and a run can be repeated
exactly. No merge joins two words, so occurrences of a word with the same skips
are cut once in a block; the agendas of all words advance together, one merge
each at a time.

A word of n characters has n - 1 inner boundaries. Each is the middle of one
candidate from the start, and once a merge removes it, the new piece makes up to
two more, with its left and its right neighbour. So three numbers for each
boundary name all candidates that a word can ever have.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import blocks, coded, hashed, mixed, text_buffer

MARK = "▁"  # how pieces write a space
BLOCK_BYTES = 1 << 20  # of text that are cut at once
NONE = np.iinfo(np.int64).max
SHORT = 22  # characters of the longest words whose skips fit the bits of one number
AT_ONCE = 1 << 15  # words whose agendas advance together, and pieces decoded together


def model_bytes(path: str | None = None) -> bytes:
    """The content of a model file, which travels to the executors; by default the 32k BPE model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each `first` on, as many as `size` says."""
    return np.repeat(first - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))


def _skipped(keys: np.ndarray, candidate: np.ndarray | int, skip: int) -> np.ndarray:
    """Whether the candidates of that number are skipped, in `skip` of 2 ** 32 cases."""
    # Mixed twice: after one step, the draws of a key would lie at fixed distances.
    return mixed(mixed(keys, np.uint64(candidate)), np.uint64(0)) >> np.uint64(32) < skip


def skips(keys: np.ndarray, sizes: np.ndarray, dropout: float) -> np.ndarray:
    """For each word of up to SHORT characters a number whose bits are its skipped candidates; longer words keep their key."""
    skip = round(dropout * (1 << 32))
    out = np.where(sizes > SHORT, keys if skip else np.uint64(0), np.uint64(0))
    if skip:
        rest = np.flatnonzero((sizes > 1) & (sizes <= SHORT))
        for k in range(3 * (SHORT - 1)):
            if k % 3 == 0:
                rest = rest[sizes[rest] > k // 3 + 1]
            out[rest] |= _skipped(keys[rest], k, skip).astype(np.uint64) << np.uint64(k)
    return out


class Pieces:
    """The vocabulary of a BPE model with byte fallback, as tables."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        names = library.id_to_piece(list(range(size)))
        plain = {name: i for i, name in enumerate(names) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))}
        if MARK not in plain or any(MARK in name.lstrip(MARK) for name in plain) or not library.is_byte(library.piece_to_id("<0x00>")):
            raise ValueError("a BPE model with byte fallback and pieces that never hold a space after another character is needed")
        self.byte = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.single = np.full(0x110000, -1, np.int64)  # the piece of each character
        for name, i in plain.items():
            if len(name) == 1:
                self.single[ord(name)] = i
        self.single[0x20], self.single[ord(MARK)] = plain[MARK], -1  # the mark itself goes to bytes, or it would come back as a space
        scores = np.array(library.get_score(list(range(size))))
        order = np.empty(size, np.int64)
        order[np.lexsort((np.arange(size), -scores))] = np.arange(size)
        merges = {(plain[name[:k]] << 32 | plain[name[k:]]): i for name, i in plain.items() for k in range(1, len(name)) if name[:k] in plain and name[k:] in plain}
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[pair] for pair in self.pairs.tolist()], np.int64)
        self.order = order
        raw = [bytes([int(name[3:5], 16)]) if library.is_byte(i) else name.replace(MARK, " ").encode() if name in plain else b"" for i, name in enumerate(names)]
        self.sizes = np.array([len(x) for x in raw])
        self.raw, self.first = np.frombuffer(b"".join(raw), np.uint8), np.cumsum(self.sizes) - self.sizes

    def _candidates(self, left: np.ndarray, right: np.ndarray, key: np.ndarray, long: np.ndarray, candidate: np.ndarray, skip: int) -> tuple[np.ndarray, np.ndarray]:
        """Agenda order and result of merging pairs; NONE for those that don't merge or are skipped."""
        pair = left << 32 | right
        slot = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        good = (left >= 0) & (right >= 0) & (self.pairs[slot] == pair)
        piece = self.merged[slot]
        if skip:
            candidate = candidate.astype(np.uint64)
            good &= (key >> (candidate & np.uint64(63)) & np.uint64(1) == 0) | long
            if long.any():
                good[long] &= ~_skipped(key[long], candidate[long], skip)
        return np.where(good, self.order[piece], NONE), piece

    def cut(self, words: pa.Array, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all words in a row, and how many each has. `keys` are their `skips`."""
        text = b"".join(words.to_pylist()).decode()
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        data, bounds = text_buffer(words)
        sizes = np.add.reduceat((data & 0xC0) != 0x80, bounds[:-1], dtype=np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        place = _ranges(np.zeros(len(words), np.int64), sizes)
        piece = self.single[chars]
        piece = np.where(piece < 0, -1 - chars, piece)
        skip = round(dropout * (1 << 32))
        last = np.append(word[1:] != word[:-1], True)
        long = sizes > SHORT
        rank, result = self._candidates(piece, np.append(piece[1:], -1), keys[word], long[word], 3 * place, skip)
        rank[last] = NONE
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(word):
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank, heads)
            counts = np.diff(np.append(heads, len(word)))
            over = np.repeat(best == NONE, counts)
            if over.any():
                done.append((word[over], piece[over]))
                word, place, piece, rank, result = (x[~over] for x in (word, place, piece, rank, result))
                counts, best = counts[best != NONE], best[best != NONE]
                if not len(word):
                    break
            at = np.flatnonzero(rank == np.repeat(best, counts))
            at = at[np.append(True, word[at][1:] != word[at][:-1])]  # the leftmost of equals
            piece[at] = result[at]
            stay = np.ones(len(word), bool)
            stay[at + 1] = False
            removed = 3 * (place[at + 1] - 1)  # the first number of the boundary
            at -= np.arange(len(at))  # one piece is gone for each merge before
            word, place, piece, rank, result = (x[stay] for x in (word, place, piece, rank, result))
            fresh, candidate = np.concatenate([at, at[at > 0] - 1]), np.concatenate([removed + 1, removed[at > 0] + 2])
            following = np.minimum(fresh + 1, len(word) - 1)
            rank[fresh], result[fresh] = self._candidates(piece[fresh], piece[following], keys[word[fresh]], long[word[fresh]], candidate, skip)
            rank[fresh[(following == fresh) | (word[following] != word[fresh])]] = NONE
        word, piece = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return self._with_bytes(word[order], piece[order], len(words))

    def _with_bytes(self, word: np.ndarray, piece: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        missing = np.flatnonzero(piece < 0)
        if len(missing):
            codes = [self.byte[list(chr(-1 - c).encode())] for c in piece[missing].tolist()]
            sizes = np.ones(len(piece), np.int64)
            sizes[missing] = [len(x) for x in codes]
            word, spread = np.repeat(word, sizes), np.repeat(piece, sizes)
            spread[spread < 0] = np.concatenate(codes)
            piece = spread
        return piece, np.bincount(word, minlength=n)

    def encode(self, texts: pa.Array, seeds: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all texts in a row, and where each text's start and end. `seeds` key the skips of each text."""
        data, bounds = text_buffer(texts)
        full = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][full], 0x20)  # SentencePiece puts a space before each text
        bounds = bounds + np.append(0, np.cumsum(full))
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
        new = (data == 0x20) & np.append(True, data[:-1] != 0x20)
        new[bounds[:-1][full]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(data))
        codes, distinct = coded(data, starts, ends)
        at = np.searchsorted(starts, bounds)
        counts = np.diff(at)
        keys = mixed(np.repeat(seeds, counts), _ranges(np.zeros(len(counts), np.int64), counts).astype(np.uint64))
        raw, limits = text_buffer(distinct)
        sizes = np.add.reduceat((raw & 0xC0) != 0x80, limits[:-1], dtype=np.int64)
        both = np.stack([codes.astype(np.uint64), skips(keys, sizes[codes], dropout)], axis=1)
        found = pa.Array.from_buffers(pa.binary(16), len(both), [None, pa.py_buffer(both)]).dictionary_encode()
        slot = found.indices.to_numpy()
        words, keys = np.frombuffer(found.dictionary.buffers()[1], np.uint64, 2 * len(found.dictionary)).reshape(-1, 2).T
        words = words.astype(np.int64)
        del codes, ends, both
        # Some words at a time: their agendas hold many numbers for each character.
        parts = [self.cut(distinct.take(pa.array(words[k : k + AT_ONCE])), keys[k : k + AT_ONCE], dropout) for k in range(0, len(words), AT_ONCE)]
        pieces, sizes = (np.concatenate(x) for x in zip(*parts))
        counts = sizes[slot]
        return pieces[_ranges((np.cumsum(sizes) - sizes)[slot], counts)], np.append(0, np.cumsum(counts))[at]

    def decode(self, pieces: np.ndarray, at: np.ndarray) -> list[bytes]:
        """The texts that the pieces spell."""
        sizes = self.sizes[pieces]
        # Some pieces at a time: a position is eight times as large as its byte.
        data = b"".join(self.raw[_ranges(self.first[pieces[k : k + AT_ONCE]], sizes[k : k + AT_ONCE])].tobytes() for k in range(0, len(pieces), AT_ONCE))
        ends = np.append(0, np.cumsum(sizes))[at].tolist()
        return [data[a + 1 : b] if b > a else b"" for a, b in zip(ends, ends[1:])]


def encoded(docs: DataFrame, dropout: float = 0.1, seed: int = 0, model: str | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, pieces (ids of the model) and lossless, whether they decode to the text.

    Each candidate merge of each word is skipped with the chance `dropout`, by a
    hash of the seed, the document's id and text, and the word's place. With no dropout the pieces are SentencePiece's own, but for
    the character U+2581, which goes to byte pieces so that it decodes to
    itself. Null and empty texts have no pieces; null decodes to an empty text.
    """
    source = model_bytes(model)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(F.lit(seed), id, text).alias("key"))
    kind = dict(rows.dtypes)["id"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(source)
        for block in blocks(batches, "text", BLOCK_BYTES):
            ids, at = pieces.encode(block.column("text"), block.column("key").to_numpy().view(np.uint64), dropout)
            data, bounds = text_buffer(block.column("text"))
            raw = data.tobytes()
            same = [raw[a:b] == got for a, b, got in zip(bounds.tolist(), bounds[1:].tolist(), pieces.decode(ids, at))]
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())), pa.array(same)], ["id", "pieces", "lossless"])

    return rows.mapInArrow(encode, f"id {kind}, pieces array<int>, lossless boolean").withColumnRenamed("id", id)


def decoded(rows: DataFrame, model: str | None = None, id: str = "doc_id", pieces: str = "pieces") -> DataFrame:
    """Per row: its id and the text that its pieces spell; null pieces spell an empty text."""
    source = model_bytes(model)
    rows = rows.select(F.col(id).alias("id"), F.coalesce(F.col(pieces), F.array().cast("array<int>")).alias("pieces"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Pieces(source)
        for batch in batches:
            lists = batch.column("pieces")
            at = lists.offsets.to_numpy()
            texts = table.decode(lists.flatten().to_numpy(zero_copy_only=False), at - at[0])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.binary()).cast(pa.string())], ["id", "text"])

    return rows.mapInArrow(decode, f"id {dict(rows.dtypes)['id']}, text string").withColumnRenamed("id", id)


def document_pieces(spark, data_dir: str) -> DataFrame:
    """All documents as pieces with a tenth of the merges dropped, checked to decode to the texts."""
    return encoded(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumn("n_pieces", F.size("pieces"))
