"""Document quality from each document's own text and the site that it comes from.

A logistic classifier, fitted on labelled documents, turns simple measures of a
text into evidence for good quality. Evidence alone errs on odd documents, and
a site's record helps there: every host has a rate of good documents, drawn
towards the rate of all hosts, and every path of a host one drawn towards its
host's. How strongly follows from how much the sites really differ (empirical
Bayes), so a site with few documents says little and a large one speaks for
itself. A document's own vote is left out of the rates that judge it.

A well-written text can still be toxic, which only its words show. A second
classifier, fitted on documents labelled toxic or not, looks for the words that
are much more frequent in toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.warehouse import shared_root

from .batches import with_column
from .words import ALNUM, LOWER, SPACES, hashed, text_buffer, word_spans

#: Sites are sent to all tasks up to this number, and joined by a shuffle beyond it.
BROADCAST_SITES = 100_000
#: Words are told apart by as many bits of their hashes.
WORD_BITS = 18
#: Most words that mark toxic texts, and by how many standard deviations they must stand out there.
TOXIC_WORDS, STANDS_OUT = 128, 4.0

_codes = np.arange(256)
_upper = (_codes >= 65) & (_codes < 91)
_letter = _upper | ((_codes >= 97) & (_codes < 123)) | (_codes >= 128)
_digit = (_codes >= 48) & (_codes < 58)
_stop = np.isin(_codes, list(b".,;:'\"?()-"))
CLASSES = {"upper": _upper, "digit": _digit, "stop": _stop, "symbol": ~(_letter | _digit | _stop | SPACES), "space": SPACES}
MEASURES = [*CLASSES, "length", "word_length", "distinct", "stutter"]


def measures(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each whole text: shares of kinds of characters, length, and how its words repeat."""
    data, bounds = text_buffer(texts)
    starts, ends, at = word_spans(data, bounds, ~SPACES)
    size, words = np.diff(bounds), np.diff(at)
    # Sums between neighbouring edges, without an array of 64-bit numbers for every byte.
    sums = lambda values, edges: np.where(np.diff(edges) > 0, np.add.reduceat(np.append(values, values.dtype.type(0)), edges[:-1], dtype=np.int64), 0)
    hashes = hashed(data, starts, ends)
    doc = np.repeat(np.arange(len(size)), words)
    order = np.lexsort((hashes, doc))
    new = np.append(True, (np.diff(doc[order]) != 0) | (hashes[order][1:] != hashes[order][:-1]))[: len(order)]
    same = np.append(False, (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1]))[: len(order)]
    some = np.maximum(words, 1)
    return np.stack([
        *(sums(kind[data], bounds) / np.maximum(size, 1) for kind in CLASSES.values()),
        np.log1p(words), np.log1p(sums(ends - starts, at) / some),
        np.bincount(doc[order][new], minlength=len(size)) / some ** 0.9,  # long texts repeat more of their words
        sums(same, at) / some,
    ], axis=1)


def fitted(rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression, by Newton's method with a small ridge."""
    mean, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-6
    x = np.column_stack([(rows - mean) / spread, np.ones(len(rows))])
    ridge = np.diag([1.0] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (good - p) - ridge @ w)
    weights = w[:-1] / spread
    return weights, float(w[-1] - weights @ mean)


def lower_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the number, below 2 ** WORD_BITS, of every word of the texts, whatever its case."""
    data, bounds = text_buffer(texts)
    data = LOWER[data]
    starts, ends, at = word_spans(data, bounds, ALNUM)
    return np.repeat(np.arange(len(texts)), np.diff(at)), (hashed(data, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int32)


def distinct_words(texts: pa.Array) -> pa.Array:
    """Each text's distinct words as numbers."""
    row, word = lower_words(texts)
    both = np.unique(row << WORD_BITS | word)
    at = np.searchsorted(both >> WORD_BITS, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(both & ((1 << WORD_BITS) - 1), pa.int32()))


def _parts(words: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The row and number of all words, some rows at a time."""
    first = 0
    for part in words.chunks:
        yield first + np.repeat(np.arange(len(part)), np.diff(part.offsets.to_numpy())), part.flatten().to_numpy()
        first += len(part)


def toxic_words(words: pa.ChunkedArray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """A weight for every word, 0 for most, and the offset of a logistic regression on the presence of words."""
    total, within = np.zeros((2, 1 << WORD_BITS))
    for row, word in _parts(words):
        total += np.bincount(word, minlength=1 << WORD_BITS)
        within += np.bincount(word, toxic[row], minlength=1 << WORD_BITS)
    share = toxic.mean()
    excess = (within - share * total) / np.sqrt(share * (1 - share) * total + 1)
    chosen = np.argsort(-excess, kind="stable")[:TOXIC_WORDS]
    chosen = chosen[excess[chosen] > STANDS_OUT]
    column = np.full(1 << WORD_BITS, -1)
    column[chosen] = np.arange(len(chosen))
    present = np.zeros((len(words), len(chosen)))
    for row, word in _parts(words):
        hit = column[word] >= 0
        present[row[hit], column[word[hit]]] = 1
    weights = np.zeros(1 << WORD_BITS, np.float32)
    weights[chosen], offset = fitted(present, toxic)
    return weights, offset


def toxicity(texts: pa.Array, weights: np.ndarray, offset: float) -> np.ndarray:
    """The probability that each text is toxic."""
    row, word = lower_words(texts)
    hit = weights[word] != 0
    both = np.unique(row[hit] << WORD_BITS | word[hit])
    odds = offset + np.bincount(both >> WORD_BITS, weights[both & ((1 << WORD_BITS) - 1)], minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _chosen(labels: DataFrame, id: str, label: str, max_labels: int) -> DataFrame:
    """_id and _label of the labelled documents whose hash is below the share that fits the limit: about max_labels at most."""
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(id).alias("_id")).agg(F.max(label).alias("_label"))
    share = min(1.0, max_labels / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(share * (1 << 20)))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def with_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", id: str = "doc_id", text: str = "text", label: str = "quality", toxic: str = "toxic", max_labels: int = 50_000, into: str = "judged") -> DataFrame:
    """`docs` with a struct column: evidence, the text's own log-odds; host_rate and path_rate, the share of good documents expected there; quality, the probability that the document is good; and toxicity, the probability that it is toxic.

    `labels` has the id and 1 or 0 for good or bad documents, and 1 or 0 for toxic
    or harmless ones; at most about `max_labels` of them, chosen by a hash, fit each
    classifier, while rates count all documents. Null hosts and paths are sites of
    their own. Null and empty texts are judged by the same measures, all zero. Without labels of both
    kinds nothing can be learnt: evidence is 0 and all rates and qualities are 1.
    Likewise toxicity is 0 without labels of toxic and harmless documents.
    """
    spark = docs.sparkSession
    shared_root(spark)
    found = "measures of the text"
    numbers = lambda rows, compute: with_column(rows, text, found, "array<double>", lambda block: pa.array(list(compute(block.column(text))), pa.list_(pa.float64())), limit=1 << 20)

    marks = None
    if toxic.lower() in map(str.lower, labels.columns):
        rows = docs.select(F.col(id).alias("_id"), F.col(text).alias(text)).join(F.broadcast(_chosen(labels, id, toxic, max_labels)), "_id")
        sample = with_column(rows, text, found, "array<int>", lambda block: distinct_words(block.column(text)), limit=1 << 20).select(found, "_label").toArrow()
        is_toxic = (sample["_label"].to_numpy() > 0).astype(float)
        if 0 < is_toxic.sum() < len(is_toxic):
            marks = toxic_words(sample[found], is_toxic)

    def judged_by_words(texts: pa.Array) -> np.ndarray:
        """The measures, and toxicity after them."""
        return np.column_stack([measures(texts), toxicity(texts, *marks) if marks else np.zeros(len(texts))])

    site = [F.coalesce(F.col(c).cast("string"), F.lit("\0none")).alias(k) for c, k in ((host, "_host"), (path, "_path"))]
    own = numbers(docs.select(F.col(id).alias("_id"), *site, F.col(text).alias(text)), measures).drop(text).checkpoint()

    sample = own.join(_chosen(labels, id, label, max_labels), "_id").select(found, "_label").limit(2 * max_labels).collect()
    good = np.array([float(r._label > 0) for r in sample])
    by_words = F.col(f"`{found}`")[len(MEASURES)]
    if not 0 < good.sum() < len(good):
        one = F.lit(1.0)
        return numbers(docs, judged_by_words).withColumn(into, F.struct(F.lit(0.0).alias("evidence"), one.alias("host_rate"), one.alias("path_rate"), one.alias("quality"), by_words.alias("toxicity"))).drop(found)
    weights, offset = fitted(np.array([r[found] for r in sample]), good)
    prior = float(np.log(good.mean() / (1 - good.mean())))

    def log_odds(values: str) -> Column:
        return F.greatest(F.lit(-20.0), F.least(F.lit(20.0), sum((F.col(f"`{values}`")[k] * float(w) for k, w in enumerate(weights)), F.lit(offset))))

    vote = lambda odds: 1 / (1 + F.exp(-odds))
    paths = own.groupBy("_host", "_path").agg(F.sum(vote(log_odds(found))).alias("good"), F.count("*").alias("n"))
    hosts = paths.groupBy("_host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    sites = paths.join(hosts, "_host").checkpoint()

    def strength(rows: DataFrame, good: str, n: str) -> tuple[float, float]:
        """Mean rate, and how many documents the prior counts for: few if sites differ much."""
        r = rows.agg(F.sum(good), F.sum(n), F.count("*"), F.sum(F.pow(F.col(n), F.lit(2.0)))).first()
        mean = min(max(r[0] / r[1], 1e-3), 1 - 1e-3)
        spread = rows.agg(F.sum(F.col(n) * F.pow(F.col(good) / F.col(n) - mean, F.lit(2.0)))).first()[0]
        between = (spread - (r[2] - 1) * mean * (1 - mean)) / max(r[1] - r[3] / r[1], 1e-9)
        return mean, min(max(mean * (1 - mean) / max(between, 1e-9) - 1, 2.0), 1e4)

    mean, host_weight = strength(sites.select("_host", "host_good", "host_n").distinct(), "host_good", "host_n")
    _, path_weight = strength(sites, "good", "n")
    near = F.broadcast(sites) if sites.count() <= BROADCAST_SITES else sites

    odds = log_odds(found)
    host_rate = (F.col("host_good") - F.col("_vote") + mean * host_weight) / (F.col("host_n") - 1 + host_weight)
    path_rate = (F.col("good") - F.col("_vote") + F.col("_host_rate") * path_weight) / (F.col("n") - 1 + path_weight)
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() != text.lower()]
    packed = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("_row"), *site, F.col(text).alias(text))
    out = numbers(packed, judged_by_words).withColumn("_odds", odds).withColumn("_vote", vote(F.col("_odds"))).join(near, ["_host", "_path"])
    out = out.withColumn("_host_rate", host_rate).withColumn("_path_rate", path_rate).withColumn("_evidence", F.col("_odds") - prior)
    bounded = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("_path_rate")))
    judged = F.struct(F.col("_evidence").alias("evidence"), F.col("_host_rate").alias("host_rate"), F.col("_path_rate").alias("path_rate"), vote(F.col("_evidence") + _logit(bounded)).alias("quality"), by_words.alias("toxicity"))
    kept = [F.col(text).alias(c) if c.lower() == text.lower() else F.col("_row")[c].alias(c) for c in docs.columns if c.lower() != into.lower()]
    return out.select(*kept, judged.alias(into))


def _kept(judged: str, threshold: float = 0.5) -> Column:
    return (F.col(f"`{judged}`.quality") >= threshold) & (F.col(f"`{judged}`.toxicity") < 0.5)


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **columns: str) -> DataFrame:
    """The documents, columns unchanged, whose probability of good quality is at least the threshold and that are more likely harmless than toxic."""
    judged = "quality by text and site"
    return with_quality(docs, labels, into=judged, **columns).where(_kept(judged, threshold)).drop(judged)


def document_quality(spark, data_dir: str) -> DataFrame:
    """Every document's quality by its text, its source and its language there, and its toxicity by its words, learnt from the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "lang", "text")
    judged = with_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select("doc_id", "judged.*", _kept("judged").alias("keep"))
