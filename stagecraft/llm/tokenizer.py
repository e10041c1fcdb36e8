"""Token ids of whole texts by a byte-level BPE of the `tokenizers` library.

The library's pattern always starts a token at a space before anything that is
not white space, and between an ASCII letter and ASCII punctuation other than
an apostrophe. Texts are cut at these places, so that each distinct piece of a
block is encoded once; the ids are those of the whole text. The string of an
added token, such as a special one, is a piece of its own and gets its own id.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa

from .words import coded

SPACE = 0x20
_codes = np.arange(256)
LETTER = ((_codes | 32) >= ord("a")) & ((_codes | 32) <= ord("z")) & (_codes < 128)
#: ASCII white space by Unicode's rule, and first bytes of longer characters that may be white space.
MAYBE_SPACE = np.isin(_codes, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3])
MARK = (_codes > 0x20) & (_codes < 0x7F) & ~LETTER & ~np.isin(_codes, [ord("'"), *range(0x30, 0x3A)])
#: Byte-level BPE writes bytes as characters: printable ones as they are, the others from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
AS_TEXT = {byte: 0x100 + n for n, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}
AS_SPACE = chr(AS_TEXT[SPACE])
#: Distinct pieces that a task remembers from one block to the next.
REMEMBERED = 1 << 19


def tokenizer_json(path: str | None = None) -> str:
    """The content of a tokenizer file, which travels to the executors; by default the 50k byte-level BPE in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes blocks of texts; made once in each task."""

    def __init__(self, source: str):
        from tokenizers import Tokenizer

        spec = json.loads(source)
        if (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec["pre_tokenizer"].get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("a byte-level BPE tokenizer without prefix space or normalizer is needed")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(source)
        added = {token["content"].encode(): token for token in spec.get("added_tokens", [])}
        if any(token[flag] for token in added.values() for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.added = {content: token["id"] for content, token in added.items()}
        # The longest of those that start at the same place counts.
        self.apart = re.compile(b"|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}  # ids as 32-bit integers
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)  # bytes of each token
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def pieces(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces that are encoded on their own start and end."""
        cut = np.zeros(len(data) + 1, bool)
        left, right = data[:-1], data[1:]
        cut[: len(right)] |= (left == SPACE) & ~MAYBE_SPACE[right]
        cut[1 : len(data)] |= (LETTER[left] & MARK[right]) | (MARK[left] & LETTER[right])
        cut[bounds] = True
        raw = data.tobytes() if self.apart else b""
        if any(token in raw for token in self.added):
            for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
                for found in self.apart.finditer(raw, start, end):
                    cut[found.start() : found.end()] = False
                    cut[[found.start(), found.end()]] = True
        at = np.flatnonzero(cut)
        return at[:-1], at[1:]

    def encoded(self, piece: bytes) -> list[int]:
        if piece in self.added:
            return [self.added[piece]]
        text = piece.decode()
        word = text[1:] if text[0] == " " else text
        if word.isalpha():  # one token of the pattern: only the merges are left to do
            plain = word if word.isascii() else word.encode().decode("latin-1").translate(AS_TEXT)
            return [token.id for token in self.model.tokenize(plain if word is text else AS_SPACE + plain)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def ids(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start and end."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        starts, ends = self.pieces(data, bounds)
        codes, distinct = coded(data, starts, ends)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, each = self.known, []
        for piece in distinct.to_pylist():
            if (own := known.get(piece)) is None:
                own = known[piece] = array("i", self.encoded(piece)).tobytes()
            each.append(own)
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
        flat = np.frombuffer(b"".join(each), np.int32)
        counts = sizes[codes]
        ends_at = np.cumsum(counts)
        shift = (np.cumsum(sizes) - sizes)[codes] - (ends_at - counts)
        ids = flat[np.repeat(shift, counts) + np.arange(ends_at[-1])]
        return ids, np.append(0, ends_at)[np.searchsorted(starts, bounds)]


def fields(arrays: dict[str, pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(arrays.values()), list(arrays))
