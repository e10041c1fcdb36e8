"""Secrets in documents: candidates by form, false positives removed by a random forest.

Every long run of key-like characters that has a digit or changes case is a
candidate, and so is any very long one, and whatever is assigned to a name such as password, whole and
at any length. Most are card numbers, identifiers or odd words. A random forest,
trained on labelled findings, tells them apart by length, the transitions
between characters, how much of the candidate is made of dictionary words, the
path it was found at and the words around it. Dictionary and transitions are
counted over the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.warehouse import shared_root

from .batches import with_column
from .planted import planted
from .words import LOWER, blocks, coded, text_buffer, word_spans

SHORTEST = 12
ALWAYS = 24  # a run this long needs neither digit nor change of case
PLANTED = 6000  # findings of known formats that train the forest besides a corpus's own
KEY = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"))
LETTERS = ((np.arange(256) >= 97) & (np.arange(256) < 123)) | (np.arange(256) >= 128)
BUCKETS = 16  # for the path and for each neighbouring word
#: Words this frequent, of all words, form the dictionary; so it has at most a million divided by this many.
FREQUENT = 20e-6
REDACTED = "<secret>"
SCANNED = 1 << 20  # bytes of text for which numbers are kept at once

SECRET, HARMLESS = 1, 0
#: Findings that their form or the word before them settles, to label a corpus that has no labels yet.
ISSUED = re.compile(r"(AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{20,}")
PLAIN = r"^(?!.*[a-z]{24})([0-9-]+|(?:[A-Z]?[a-z]{2,}+[-/_]?)++[0-9]{0,4})$"  # numbers, and names made of words
NAMES = r"(?:password|passwd|secret|token|api_?key|access_?key)"
NAMED = re.compile(f"{NAMES}$")
#: What is assigned to such a name: all between quotes, or all up to the next space.
ASSIGNED = re.compile((NAMES + r"""["']?[ \t]*[=:]+[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|["']?(\S*[^\s"',;]))""").encode(), re.IGNORECASE)


class Corpus:
    """How often letters follow each other and which words are frequent, over all documents."""

    def __init__(self, words: list[str], pairs: np.ndarray):
        self.words = frozenset(words)
        counts = pairs.reshape(256, 256) + 0.5
        self.surprise = -np.log2(counts / counts.sum(axis=1, keepdims=True))

    @classmethod
    def counted(cls, docs: DataFrame, text: str) -> Corpus:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs = np.zeros(1 << 16, np.int64)
            for block in blocks(batches, "text"):
                data, bounds = text_buffer(block.column("text"))
                low = LOWER[data]
                for k in range(0, len(low) - 1, SCANNED):
                    part = low[k : k + SCANNED + 1]
                    pairs += np.bincount(part[:-1].astype(np.int64) << 8 | part[1:], minlength=1 << 16)
                starts, ends, _ = word_spans(low, bounds, LETTERS)
                codes, distinct = coded(low, starts, ends)
                yield pa.RecordBatch.from_arrays([distinct.cast(pa.string()), pa.array(np.bincount(codes, minlength=len(distinct))), pa.nulls(len(distinct), pa.int32())], ["word", "n", "pair"])
            seen = np.flatnonzero(pairs)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(seen), pa.string()), pa.array(pairs[seen]), pa.array(seen.astype(np.int32))], ["word", "n", "pair"])

        counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n bigint, pair int").groupBy("word", "pair").agg(F.sum("n").alias("n")).checkpoint()
        total = counts.where("word is not null").agg(F.sum("n")).first()[0] or 0
        words = [r.word for r in counts.where((F.col("n") >= max(2.0, FREQUENT * total)) & (F.length("word") > 2)).select("word").collect()]
        pairs = np.zeros(1 << 16)
        for row in counts.where("pair is not null").collect():  # 65,536 at most
            pairs[row.pair] = row.n
        return cls(words, pairs)

    def coverage(self, value: str) -> float:
        """The share of a candidate that dictionary words cover, longest first from the left."""
        low, at, covered = value.lower(), 0, 0
        while at < len(low):
            size = next((n for n in range(min(16, len(low) - at), 2, -1) if low[at : at + n] in self.words), 0)
            covered += size
            at += size or 1
        return covered / len(low)


def candidates(texts: pa.Array) -> Iterator[tuple[int, int, int, bytes, str, str, str]]:
    """Row, first byte and end in its text, the text, the candidate, and the words before and after."""
    data, bounds = text_buffer(texts)
    starts, ends, at = word_spans(data, bounds, KEY)
    digits = np.append(0, np.cumsum((data >= 48) & (data < 58)))
    upper = (data >= 65) & (data < 91)
    turns = np.append(0, np.cumsum(np.append(False, (data[:-1] >= 97) & (data[:-1] < 123) & upper[1:])))
    odd = (digits[ends] > digits[starts]) | (turns[ends] > turns[np.minimum(starts + 1, len(data))])
    chosen = np.flatnonzero((ends - starts >= SHORTEST) & odd | (ends - starts >= ALWAYS))
    raw = data.tobytes()
    limits = bounds.tolist()
    named = np.array([(row, *found.span(found.lastindex)) for row, (a, b) in enumerate(zip(limits, limits[1:])) for found in ASSIGNED.finditer(raw, a, b)], np.int64).reshape(-1, 3)
    # A run inside an assigned value is no candidate of its own.
    following = np.searchsorted(named[:, 2], starts[chosen], side="right")
    chosen = chosen[np.append(named[:, 1], len(data))[following] >= ends[chosen]]
    spans = np.concatenate([named, np.stack([np.searchsorted(at, chosen, side="right") - 1, starts[chosen], ends[chosen]], axis=1)])
    for row, a, b in spans[np.argsort(spans[:, 1])].tolist():
        low, high = int(bounds[row]), int(bounds[row + 1])
        before = raw[max(low, a - 60) : a].decode(errors="ignore").lower().rstrip("\"'=: \t(").split()
        after = raw[b : min(high, b + 60)].decode(errors="ignore").lower().lstrip("\"' \t)").split()
        yield row, a - low, b - low, raw[a:b].decode(), (before or [""])[-1], (after or [""])[0], raw[max(low, a - 1) : a].decode(errors="ignore")


def _bucket(word: str | None) -> list[float]:
    out = [0.0] * BUCKETS
    out[xxhash.xxh32_intdigest(word or "") % BUCKETS] = 1.0
    return out


def features(corpus: Corpus, value: str, before: str, after: str, joint: str, path: str | None) -> list[float]:
    raw = np.frombuffer(value.encode(), np.uint8)
    low = LOWER[raw].astype(np.int64)
    kinds = np.searchsorted([48, 58, 65, 91, 97, 123], raw, side="right")
    return [
        float(len(raw)), float(np.mean(kinds == 1)), float(np.mean(kinds == 3)), float(np.mean(kinds[1:] != kinds[:-1])) if len(raw) > 1 else 0.0,
        float(corpus.surprise[low[:-1], low[1:]].mean()) if len(raw) > 1 else 0.0, len(set(value)) / len(value), corpus.coverage(value),
        float(np.mean(kinds % 2 == 0)), float(np.mean((kinds == 1) | (raw >= 97) & (raw < 103))), float(bool(NAMED.search(before))), float(joint in "=:\"'" and joint != ""), *_bucket(path), *_bucket(before), *_bucket(after),
    ]


class Forest:
    """A random forest of binary trees: bootstrap rows, a few random splits tried at each node."""

    def __init__(self, rows: np.ndarray, secret: np.ndarray, trees: int = 50, depth: int = 10, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.trees = []
        for _ in range(trees):
            pick = rng.integers(0, len(rows), len(rows))
            self.trees.append(self._grown(rows[pick], secret[pick], depth, rng))

    def _grown(self, rows: np.ndarray, secret: np.ndarray, depth: int, rng: np.random.Generator):
        share = float(secret.mean())
        if depth == 0 or share in (0.0, 1.0) or len(rows) < 4:
            return share
        best = None
        for k in rng.choice(rows.shape[1], max(4, rows.shape[1] // 3), replace=False):
            low, high = rows[:, k].min(), rows[:, k].max()
            if low < high:
                for cut in rng.uniform(low, high, 4):
                    left = rows[:, k] <= cut
                    p, q, n = secret[left].mean(), secret[~left].mean(), left.mean()
                    impurity = n * p * (1 - p) + (1 - n) * q * (1 - q)
                    if best is None or impurity < best[0]:
                        best = impurity, k, cut, left
        if best is None:
            return share
        _, k, cut, left = best
        return int(k), float(cut), self._grown(rows[left], secret[left], depth - 1, rng), self._grown(rows[~left], secret[~left], depth - 1, rng)

    def probability(self, row: list[float]) -> float:
        total = 0.0
        for node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += node
        return total / len(self.trees)


def findings(docs: DataFrame, id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """All candidates: id, path, start and stop in bytes of the text, value, before, after and joint, the character before."""
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(path).cast("string").alias("path"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", SCANNED):
            found = list(zip(*candidates(block.column("text")))) or [()] * 7
            take = pa.array(found[0], pa.int64())
            values = [pa.array(x, t) for x, t in zip(found[1:], [pa.int64()] * 2 + [pa.string()] * 4)]
            yield pa.RecordBatch.from_arrays([block.column("id").take(take), block.column("path").take(take), *values], ["id", "path", "start", "stop", "value", "before", "after", "joint"])

    schema = f"id {dict(rows.dtypes)['id']}, path string, start bigint, stop bigint, value string, before string, after string, joint string"
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id)


def labelled_by_form(found: DataFrame) -> DataFrame:
    """Findings with `secret`, 1 or 0, where their form or the word before settles it: issued keys and named values against plain numbers and words."""
    after_name = F.lower("before").rlike(NAMED.pattern)
    named = after_name & F.col("joint").isin("=", ":", '"', "'")
    secret = F.when(F.col("value").rlike(f"^({ISSUED.pattern})$") | named, SECRET).when(~after_name & F.col("value").rlike(PLAIN), HARMLESS)
    return found.withColumn("secret", secret).where("secret is not null")


def with_secrets(docs: DataFrame, labelled: DataFrame | None = None, max_labels: int = 20_000, id: str = "doc_id", text: str = "text", path: str = "source", into: str = "secrets") -> DataFrame:
    """`docs` with an array column of all candidates: start and stop in bytes of the text, value, probability and secret, whether it is one.

    `labelled` holds findings with a column `secret`, 1 or 0; by default those
    of `docs` that `labelled_by_form` settles, and `PLANTED` ones of known formats. At most about `max_labels`
    distinct ones, half of them secrets, chosen by a hash, train the forest. Null and empty texts have no
    candidates; null paths are a path of their own. If `labelled` has one kind
    only, every candidate gets that kind; if it is empty, none is a secret.
    """
    shared_root(docs.sparkSession)
    corpus = Corpus.counted(docs, text)
    finding = ["value", "before", "after", "joint", "path", "secret"]
    # Copies count once, and each label has its own share, so that neither copies nor a frequent label push others out.
    known = (labelled if labelled is not None else labelled_by_form(findings(docs, id, text, path))).where("secret is not null").select(finding).distinct().checkpoint()
    sizes = {r.secret: r["count"] for r in known.groupBy("secret").count().collect()}
    order, rows = F.xxhash64(*finding), []
    for secret, size in sorted(sizes.items()):
        share = min(1.0, max_labels / len(sizes) / size)
        rows += known.where((F.col("secret") == secret) & (F.pmod(order, F.lit(1 << 20)) < int(share * (1 << 20)))).orderBy(order, *finding).limit(max_labels).collect()
    if labelled is None and (rows or corpus.words):
        rows += planted(rows, sorted(corpus.words), PLANTED)
    forest = None
    if rows:
        forest = Forest(np.array([features(corpus, r.value, r.before, r.after, r.joint, r.path) for r in rows]), np.array([float(r.secret) for r in rows]))

    def judge(block: pa.RecordBatch) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(block.num_rows)]
        for row, start, stop, value, before, after, joint in candidates(block.column(text)):
            where = block.column(path)[row].as_py()
            p = forest.probability(features(corpus, value, before, after, joint, None if where is None else str(where))) if forest else 0.0
            out[row].append({"start": start, "stop": stop, "value": value, "probability": p, "secret": p >= 0.5})
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("value", pa.string()), ("probability", pa.float64()), ("secret", pa.bool_())])))

    return with_column(docs, text, into, "array<struct<start: bigint, stop: bigint, value: string, probability: double, secret: boolean>>", judge, SCANNED)


def redacted(docs: DataFrame, labelled: DataFrame | None = None, text: str = "text", **columns: str) -> DataFrame:
    """All documents, columns unchanged, with each secret in their texts replaced by `<secret>`."""
    found = "secrets of the text"

    def replace(block: pa.RecordBatch) -> pa.Array:
        texts = []
        for whole, spans in zip(block.column(text), block.column(found), strict=True):
            value = whole.as_py()
            if hits := [s for s in spans.as_py() if s["secret"]]:
                raw, at, parts = value.encode(), 0, []
                for s in hits:
                    parts += [raw[at : s["start"]], REDACTED.encode()]
                    at = s["stop"]
                value = b"".join([*parts, raw[at:]]).decode()
            texts.append(value)
        return pa.array(texts, pa.string())

    out = with_column(with_secrets(docs, labelled, text=text, into=found, **columns), text, text, "string", replace, SCANNED)
    return out.select(docs.columns)


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Every candidate for a secret in the documents, how likely it is one, and the decision."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return with_secrets(docs).select("doc_id", F.inline("secrets"))
