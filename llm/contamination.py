"""Finding benchmark items inside training documents with suffix arrays.

Each batch of documents is a shard with a suffix array over its words. Every suffix of
every benchmark item is binary-searched in it; matches that continue each other are joined
to the longest verbatim ones, with their places in item and document. Only suffixes whose
next words all occur in the benchmark can match, so only those are sorted.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from custpulse.sources.tables import read_table
from llm.common import add_columns

WINDOW = 13
#: Benchmark text that one pass over the documents looks for; larger ones take several.
BLOCK_BYTES = 32 << 20
_A_TO_Z = range(ord("A"), ord("Z") + 1)
#: Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower case.
_TO_WORDS = bytes(c + 32 if c in _A_TO_Z else c if c >= 0x80 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


def suffix_array(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``starts`` in the order of the suffixes of ``words`` that begin there; a 0 ends them."""
    rank, step = np.append(words, 0), 1
    longest = int(np.diff(np.flatnonzero(np.concatenate([[0], rank]) == 0)).max(initial=1))
    while step < longest:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:]
        rank = np.unique(np.where(rank == 0, 0, rank * (int(rank.max()) + 1) + after), return_inverse=True)[1]
        step *= 2
    return starts[np.argsort(rank[starts], kind="stable")]


class ItemSuffixes:
    """The words of all benchmark items as one array of numbers, and their windows."""

    def __init__(self, items: list[tuple], window: int = WINDOW):
        self.number: dict[bytes, int] = {}
        words, self.item, self.offset, self.size, begin = [], [], [], [], []
        self.ids = [i for i, _ in items]
        for i, (_, text) in enumerate(items):
            own = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            size = min(window, len(own))
            for j in range(len(own) - size + 1 if own else 0):
                begin.append(len(words) + j)
                self.item.append(i)
                self.offset.append(j)
                self.size.append(size)
            words += [*own, 0]
        self.item, self.offset, self.size = (np.array(x, np.int64) for x in (self.item, self.offset, self.size))
        self.words, self.begin = np.array(words, np.int64), np.array(begin, np.int64)
        self.least = int(self.size.min(initial=window))

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, position) of each place in ``words`` where a window occurs."""
        run = np.ones(max(len(words) - self.least + 1, 0), bool)
        for i in range(self.least):
            run &= words[i:len(run) + i] != 0
        starts = np.flatnonzero(run)
        none = np.zeros(0, np.int64)
        if not len(starts) or not len(self.begin):
            return none, none
        # Leave out the words that no such suffix reaches.
        reach = np.zeros(len(words) + 1, np.int64)
        np.add.at(reach, starts, 1)
        np.add.at(reach, starts + self.least, -1)
        used = np.cumsum(reach[:-1]) > 0
        edge = used & ~np.concatenate([used[1:], [False]])
        held = np.flatnonzero(used | np.concatenate([[False], edge[:-1]]))
        dense = np.where(used[held], words[held], 0)
        order = suffix_array(dense, np.searchsorted(held, starts))
        dense = np.concatenate([dense, np.zeros(int(self.size.max()) + 1, np.int64)])
        low, high = np.zeros(len(self.begin), np.int64), np.full(len(self.begin), len(order))
        for depth in range(int(self.size.max())):
            at = np.flatnonzero((self.size > depth) & (low < high))
            want = self.words[self.begin[at] + depth]
            left = _bisect(dense, order, depth, low[at], high[at], want)
            high[at] = _bisect(dense, order, depth, left, high[at], want + 1)
            low[at] = left
        n = np.maximum(high - low, 0)
        window = np.repeat(np.arange(len(n)), n)
        nth = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n)
        return window, held[order[low[window] + nth]]


def _bisect(words, order, depth, low, high, want) -> np.ndarray:
    """For all searches at once: the first suffix in [low, high) whose word at ``depth`` is
    ``want`` or more."""
    low, high = low.copy(), high.copy()
    while len(at := np.flatnonzero(low < high)):
        mid = (low[at] + high[at]) // 2
        less = words[order[mid] + depth] < want[at]
        low[at[less]] = mid[less] + 1
        high[at[~less]] = mid[~less]
    return low


def _matches(tests: ItemSuffixes, texts: list) -> tuple[list[int], list[list[tuple]]]:
    """Per text: its number of words, and its longest matches as (item, word in the item,
    word in the text, words)."""
    numbers, sizes = [], []
    for text in texts:
        words = words_of(text)
        sizes.append(len(words))
        numbers.append(np.fromiter(map(tests.number.get, words, repeat(0)), np.int64, len(words)))
        numbers.append(np.zeros(1, np.int64))
    window, at = tests.search(np.concatenate(numbers) if numbers else np.zeros(0, np.int64))
    starts = np.cumsum([0, *[n + 1 for n in sizes]])
    found = [[] for _ in texts]
    if len(at):
        item, offset = tests.item[window], tests.offset[window]
        order = np.lexsort((offset, at - offset, item))
        item, offset, at, size = item[order], offset[order], at[order], tests.size[window[order]]
        new = np.ones(len(at), bool)
        new[1:] = (item[1:] != item[:-1]) | (np.diff(at) != 1) | (np.diff(offset) != 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        text_no = np.searchsorted(starts, at[first], "right") - 1
        for t, i, o, p, n in zip(text_no.tolist(), item[first].tolist(), offset[first].tolist(),
                                 (at[first] - starts[text_no]).tolist(),
                                 (at[last] - at[first] + size[last]).tolist()):
            found[t].append((tests.ids[i], o, p, n))
    return sizes, found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text",
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with n_words, n_hit and matches.

    A match is a run of words that document and item share, of ``window`` words or more,
    or a whole item if it is shorter: (item, item_word, doc_word, n_words). ``n_hit``
    counts the document's words inside matches. Null texts have no words, and items
    without words match nothing; repeated items and rows are searched each for itself. The
    benchmark is read in blocks of about ``block_bytes``, one pass over a document each."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / block_bytes))
    kept = [c for c in docs.columns if c not in ("n_words", "n_hit", "matches")]
    mark = "_"
    while any(c.startswith(mark) for c in kept):
        mark += "_"
    out, lists = docs.select(*kept), [f"{mark}{block}" for block in range(n_blocks)]
    for block, found in enumerate(lists):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block)
        out = add_columns(out, text_col, f"n_words long, {found} array<struct<item: string, item_word: long, "
                                         "doc_word: long, n_words: long>>",
                          _searcher([tuple(r) for r in own.collect()], window, found))
    matches = F.flatten(F.array(*lists))
    return out.select(*kept, "n_words", _covered(matches).alias("n_hit"), matches.alias("matches"))


def _searcher(items: list[tuple], window: int, name: str):
    made: list[ItemSuffixes] = []

    def search(texts: list) -> dict:
        if not made:
            made.append(ItemSuffixes(items, window))
        sizes, found = _matches(made[0], texts)
        keys = ("item", "item_word", "doc_word", "n_words")
        return {"n_words": sizes, name: [[dict(zip(keys, m)) for m in ms] for ms in found]}

    return search


def _covered(matches: Column) -> Column:
    """Words inside the union of the matches: each adds those after the furthest end so far."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.doc_word.alias("a"), (m.doc_word + m.n_words).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, start, lambda x, m: F.struct(
        (x.total + F.greatest(m.b - F.greatest(m.a, x.end), F.lit(0))).alias("total"),
        F.greatest(m.b, x.end).alias("end")), lambda x: x.total)


def is_contaminated():
    """At least one word in twenty lies inside a match."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it stands in the benchmark, and in which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m.item), F.isnotnull)))
    return benchmark_matches(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
