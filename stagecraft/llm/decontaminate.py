"""Benchmark decontamination with suffix arrays of the training text.

The training documents are cut into shards of a few MB. Each shard sorts the
suffixes of its word sequence that are long enough to hold a test window and
use only words of the benchmark; every suffix of every test item is then
looked up by binary search, one word deeper at a time. That gives the longest
verbatim match of each test suffix and where it occurs, whatever number of
shards there is, and no row of the corpus leaves its task.

The benchmark travels to all tasks in parts of bounded size, one pass over the
corpus for each part, so a benchmark of any size works.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import with_column
from .words import ALNUM, LOWER, hashed, text_buffer, word_spans

#: Characters of test items that are sent to the tasks at once.
PART_CHARS = 16 << 20

REPORT = "struct<n_words: bigint, n_hit: bigint, items: array<string>, longest: int, longest_item: string, longest_at: bigint, spans: array<bigint>>"


class Suffixes:
    """All suffixes of the test items, with words as codes from 1."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        low, bounds = _lower(pa.array(texts, pa.string()))
        starts, ends, at = word_spans(low, bounds, ALNUM)
        self.vocabulary, codes = np.unique(hashed(low, starts, ends), return_inverse=True)
        sizes = np.diff(at)
        self.ids, self.codes = ids, np.append(codes + 1, 0)
        self.item = np.repeat(np.arange(len(ids)), sizes)
        self.first = np.arange(len(starts))
        self.length = np.repeat(at[1:], sizes) - self.first
        whole = np.minimum(sizes, window)
        self.need = np.repeat(whole, sizes)  # words of a window of this item
        self.shortest = int(whole[whole > 0].min(initial=window))
        self.deepest = int(sizes.max(initial=0))


def _lower(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_buffer(texts)
    return LOWER[data], bounds


def _expanded(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of the ranges, and the range that it comes from."""
    sizes = stop - first
    owner = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner], owner


class SuffixArray:
    """Suffixes of one shard in order; only those that can hold a window of `shortest` words."""

    def __init__(self, codes: np.ndarray, doc_ends: np.ndarray, shortest: int, deepest: int):
        breaks = np.union1d(np.flatnonzero(codes == 0), doc_ends)
        at = np.flatnonzero(codes)
        run = np.searchsorted(breaks, at, side="right")
        reach = breaks[run] - at
        new = np.append(True, run[1:] != run[:-1]) if len(run) else np.zeros(0, bool)
        keep = reach[new][np.cumsum(new) - 1] >= shortest  # runs stay whole: a later suffix of the same run is a few places on
        at, reach = at[keep], reach[keep]
        # Order by one word, then by twice as many each time; a rank is the first place that equal suffixes share.
        rank = np.zeros(len(at), np.int64)
        tied, second, depth = np.arange(len(at)), codes[at], 1
        while len(tied):
            order = np.lexsort((second, rank[tied]))
            tied, second, group = tied[order], second[order], rank[tied[order]]
            head = np.append(True, group[1:] != group[:-1])
            new = head | np.append(True, second[1:] != second[:-1])
            place, part = np.arange(len(tied)), np.cumsum(new) - 1
            rank[tied] = group + place[new][part] - place[head][np.cumsum(head) - 1]
            tied = tied[np.bincount(part)[part] > 1]
            if depth >= deepest:
                break
            goes_on = reach[tied] > depth
            second = np.where(goes_on, rank[np.where(goes_on, tied + depth, 0)] + 1, 0)
            depth *= 2
        order = np.argsort(rank, kind="stable")
        order = order[reach[order] >= shortest]
        self.codes, self.at, self.reach = np.append(codes, 0), at[order], reach[order]

    def word(self, suffix: np.ndarray, depth: int) -> np.ndarray:
        """The code of a suffix's word at a depth; 0 after its end."""
        inside = self.reach[suffix] > depth
        return np.where(inside, self.codes[np.where(inside, self.at[suffix] + depth, -1)], 0)

    def narrowed(self, low: np.ndarray, high: np.ndarray, code: np.ndarray, depth: int, after: bool) -> np.ndarray:
        """The first suffix in each range whose word at the depth is `code` or more (`after`: more)."""
        low, high = low.copy(), high.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            word = self.word(middle, depth)
            right = word <= code[open_] if after else word < code[open_]
            low[open_] = np.where(right, middle + 1, low[open_])
            high[open_] = np.where(right, high[open_], middle)
        return low

    def search(self, tests: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Test suffixes whose window occurs, with its range; and ranges where matches of a window or more end, with a suffix and its words that match."""
        live = np.flatnonzero(tests.length >= tests.need)
        low, high = np.zeros(len(live), np.int64), np.full(len(live), len(self.at))
        windows, matches = [np.zeros((3, 0), np.int64)], [np.zeros((4, 0), np.int64)]
        for depth in range(tests.deepest + 1):
            if not len(live):
                break
            code = tests.codes[tests.first[live] + depth]
            after_low, after_high = self.narrowed(low, high, code, depth, False), self.narrowed(low, high, code, depth, True)
            over = (after_low >= after_high) | (tests.length[live] <= depth)
            # A match ends for the whole range, or for the places that the next word leaves out.
            ended = np.flatnonzero((over | (after_high - after_low < high - low)) & (tests.need[live] <= depth))
            if len(ended):
                ended = ended[_distinct(low[ended], high[ended])[0]]
                matches.append(np.stack([live[ended], np.full(len(ended), depth), low[ended], high[ended]]))
            live, low, high = live[~over], after_low[~over], after_high[~over]
            reached = depth + 1 == tests.need[live]
            windows.append(np.stack([live[reached], low[reached], high[reached]]))
        return np.concatenate(windows, axis=1), np.concatenate(matches, axis=1)


def _distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each group of equal rows, and the group of every row."""
    _, first, group = np.unique(np.stack(columns), axis=1, return_index=True, return_inverse=True)
    return first, group.reshape(-1)


def _report(block: pa.RecordBatch, text: str, into: str, tests: Suffixes) -> pa.Array:
    low, bounds = _lower(block.column(text))
    starts, ends, at = word_spans(low, bounds, ALNUM)
    n_docs, n_words = block.num_rows, np.diff(at)
    hashes = hashed(low, starts, ends)
    slot = np.minimum(np.searchsorted(tests.vocabulary, hashes), max(len(tests.vocabulary) - 1, 0))
    codes = np.where(tests.vocabulary[slot] == hashes, slot + 1, 0) if len(tests.vocabulary) else np.zeros(len(hashes), np.int64)
    array = SuffixArray(codes, at[1:], tests.shortest, tests.deepest)
    (suffix, first, stop), (matching, length, match_first, match_stop) = array.search(tests)

    cover = np.zeros(len(codes) + 1, np.int64)
    items: dict[int, set[str]] = {}
    longest: dict[int, tuple[int, str, int]] = {}
    if into in block.schema.names:  # what an earlier part of the benchmark has found
        for doc, old in enumerate(block.column(into).to_pylist()):
            if old["items"]:
                np.add.at(cover, at[doc] + np.array(old["spans"][::2]), 1)
                np.add.at(cover, at[doc] + np.array(old["spans"][1::2]), -1)
                items[doc], longest[doc] = set(old["items"]), (old["longest"], old["longest_item"], old["longest_at"])
    # Items that share a passage share its range, so each range is followed once.
    one, shared = _distinct(first, stop, tests.need[suffix])
    slots, owner = _expanded(first[one], stop[one])
    where = array.at[slots]
    np.add.at(cover, where, 1)
    np.add.at(cover, where + tests.need[suffix[one[owner]]], -1)
    pairs = np.unique(np.stack([np.searchsorted(at, where, side="right") - 1, owner]), axis=1)
    members = np.unique(np.stack([shared, tests.item[suffix]]), axis=1)
    limits = np.searchsorted(members[0], np.arange(len(one) + 1))
    names = [[tests.ids[item] for item in members[1, a:b]] for a, b in zip(limits, limits[1:])]
    for doc, range_ in pairs.T.tolist():
        items.setdefault(doc, set()).update(names[range_])
    # Ranges of longer matches lie within those of shorter ones, so the longest at each place is written last.
    owner = np.full(len(array.at), -1)
    for k in np.argsort(length, kind="stable").tolist():
        owner[match_first[k] : match_stop[k]] = k
    slots = np.flatnonzero(owner >= 0)
    where, owner = array.at[slots], owner[slots]
    docs = np.searchsorted(at, where, side="right") - 1
    best = np.lexsort((where, -length[owner], docs))
    best = best[np.append(True, docs[best][1:] != docs[best][:-1])] if len(best) else best
    for doc, size, item, place in zip(docs[best].tolist(), length[owner[best]].tolist(), tests.item[matching[owner[best]]].tolist(), where[best].tolist(), strict=True):
        if size > longest.get(doc, (0,))[0]:
            longest[doc] = (size, tests.ids[item], place - int(at[doc]))

    hit = np.cumsum(cover[:-1]) > 0
    rows = [{"n_words": n, "n_hit": 0, "items": [], "longest": 0, "longest_item": None, "longest_at": None, "spans": []} for n in n_words.tolist()]
    for doc in items:
        own = np.concatenate([[0], hit[at[doc] : at[doc + 1]], [0]]).astype(np.int8)
        size, item, place = longest[doc]
        rows[doc] |= {"n_hit": int(own.sum()), "items": sorted(items[doc]), "longest": size, "longest_item": item, "longest_at": place, "spans": np.flatnonzero(np.diff(own)).tolist()}
    assert len(rows) == n_docs
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("longest", pa.int32()), ("longest_item", pa.string()), ("longest_at", pa.int64()), ("spans", pa.list_(pa.int64()))]))


def with_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id", item_text: str = "text", into: str = "matches", part_chars: int = PART_CHARS) -> DataFrame:
    """`docs` with a struct column that says which test items each whole document repeats.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    A window is `window` consecutive words of an item, or all of a shorter one.
    The struct holds n_words; n_hit, the words inside any occurrence of a window;
    items, the ids of the items with occurring windows; the longest verbatim
    match, its item and first word; and spans, the word offsets where each hit
    passage starts and stops, in turn.

    A null or empty text has no words and no hits. Items without words are
    ignored; items that share an id count as one, a null id is the empty string.
    An empty benchmark hits nothing. Repeated documents are reported each.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    parts = max(1, math.ceil((items.agg(F.sum(F.length("text") + 16)).first()[0] or 0) / part_chars))
    out = docs.drop(into)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        tests = Suffixes([r.id for r in rows], [r.text for r in rows], window)
        out = with_column(out, text, into, REPORT, lambda block, tests=tests: _report(block, text, into, tests))
    return out


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """The documents, columns unchanged, that repeat no window of the benchmark."""
    found = "matches of the benchmark"
    return with_matches(docs, benchmark, window, text, into=found).where(F.col(f"`{found}`.n_hit") == 0).drop(found)


def benchmark_matches(spark, data_dir: str) -> DataFrame:
    """Per document, how much of it repeats the benchmark, and a digest of the items that it repeats."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "matches.n_words",
        "matches.n_hit",
        F.size("matches.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("matches.items", ","), 256).alias("items_sha256"),
        (F.col("matches.n_hit") > 0).alias("contaminated"),
        "matches.longest",
        "matches.longest_item",
        "matches.longest_at",
    )
