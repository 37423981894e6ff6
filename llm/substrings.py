"""Removing long byte strings that occur more than once in a corpus.

Windows of ``least`` bytes that are equal have the same smallest hash of shorter strings
inside them. Each text is cut into contexts, runs of windows with the same smallest hash,
and sorted by it: whole contexts that repeat are found there, by two hashes. Where contexts
share the smallest hash but differ, their bytes are gathered in shards with an enhanced
suffix array. A stack scan over its common prefixes walks the tree of prefix intervals, and
each interval that can't be extended to the left gives a maximal repeat with all its places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.sources.tables import read_table
from llm.common import id_key, map_rows, real_id, shuffle_partitions, staged

LEAST, _INNER = 200, 64
#: Windows in a context, so that a periodic text gives many contexts and not one huge one.
_MOST_WINDOWS = 200
_PLACE = np.uint64((1 << 18) - 1)
#: Bytes of contexts in a suffix array, and contexts with one smallest hash in a task.
SHARD_BYTES, _PART = 1 << 19, 1_500
_ORDER = ["inner", "whole", "doc", "version", "start"]


def contexts(data: bytes, room: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, ...]:
    """(smallest hash, start, windows, whether the smallest hash is there twice) of each
    context in ``data``, some texts one after the other; ``room`` says how many bytes of its
    text each byte has from itself on."""
    wide, step, made = least - _INNER + 1, 1 << 16, []
    for base in range(0, max(len(data) - least + 1, 0), step):
        h = np.frombuffer(data, np.uint8, min(len(data) - base, step + least - 1), base).astype(np.uint64)
        h = h * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)
        h ^= h >> np.uint64(29)
        size = 1
        while size < _INNER:
            h = h[:-size] * np.uint64(0xBF58476D1CE4E5B9) + h[size:]
            h ^= h >> np.uint64(31)
            size *= 2
        # The low bits tell the place, so that the smallest is the first of equal ones.
        low, size = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64), 1
        while size * 2 <= wide:
            low, size = np.minimum(low[:-size], low[size:]), size * 2
        if size < wide:
            low = np.minimum(low[:size - wide], low[wide - size:])
        own = room[base:base + len(low)]
        moved = np.concatenate([[0], np.cumsum(low[1:] != low[:-1])])
        low = low >> np.uint64(18)
        new = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (own[1:] > own[:-1])]))
        # Windows that would reach into the next text don't count.
        size = np.minimum(np.diff(np.append(new, len(low))), own[new] - least + 1)
        new, size = new[size > 0], size[size > 0]
        cuts = -(-size // _MOST_WINDOWS)
        nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        start = np.repeat(new, cuts) + nth * _MOST_WINDOWS
        size = np.minimum(np.repeat(size, cuts) - nth * _MOST_WINDOWS, _MOST_WINDOWS)
        made.append((low[start].view(np.int64), start + base, size, moved[start + size - 1] > moved[start]))
    none = np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*made))) if made else (none, none, none, none.astype(bool))


def _context_rows(least: int):
    from xxhash import xxh3_64_intdigest

    def rows(batch: dict) -> dict:
        texts = [(t or "").encode() for t in batch["text"]]
        size = np.array([len(t) for t in texts], np.int64)
        data, base = b"".join(texts), np.cumsum(size) - size
        inner, start, windows, again = contexts(data, np.repeat(base + size, size) - np.arange(len(data)), least)
        whole = np.fromiter((xxh3_64_intdigest(data[a:b]) for a, b in
                             zip(start.tolist(), (start + windows + least - 1).tolist())), np.uint64, len(start))
        of = np.searchsorted(base, start, "right") - 1
        return {"inner": inner, "whole": whole.view(np.int64), "doc": np.array(batch["doc"], np.int64)[of],
                "version": np.array(batch["version"], np.int64)[of], "start": start - base[of],
                "windows": windows, "again": again}

    return rows


def _sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts sorted by _ORDER that repeat: ``copied`` ones as a whole, beside an equal
    one; the others stand beside one with the same smallest hash, or hold that hash twice.
    A partition's first and last context may have such a neighbour in the next partition."""
    names = [*_ORDER, "windows", "again"]
    held, decided = None, 0

    def decide(now: dict, last: int) -> pa.RecordBatch:
        n = len(now["inner"])
        inner = np.concatenate([[False], now["inner"][1:] == now["inner"][:-1], [False]])
        whole = np.concatenate([[False], now["whole"][1:] == now["whole"][:-1], [False]]) & inner
        copied = whole[:-1] | whole[1:]
        other = (inner & ~whole)[:-1] | (inner & ~whole)[1:] | now["again"] & ~copied
        other[0] |= decided == 0
        other[-1] |= last == n
        chosen = np.flatnonzero((copied | other)[decided:last]) + decided
        out = {k: now[k][chosen] for k in ("inner", "doc", "version", "start", "windows")}
        return pa.RecordBatch.from_pydict({**out, "copied": copied[chosen], "mixed": other[chosen]})

    for batch in batches:
        if batch.num_rows:
            now = {k: batch.column(k).to_numpy(zero_copy_only=False) for k in names}
            if held is not None:
                now = {k: np.concatenate([held[k], now[k]]) for k in names}
            n = len(now["inner"])
            if n - 1 > decided:
                yield decide(now, n - 1)
            held, decided = {k: v[-2:] for k, v in now.items()}, min(n, 2) - 1
            if n == 1:
                held, decided = now, 0
    if held is not None:
        yield decide(held, len(held["inner"]))


def maximal_repeats(texts: list[bytes], least: int = LEAST) -> Iterator[tuple[int, np.ndarray]]:
    """(length, places) of the maximal repeats of ``least`` bytes or more in ``texts``,
    which are short; places count bytes through all texts.

    A repeat is maximal if its places have different bytes, or ends of texts, before and
    after them. The suffix array holds all suffixes of ``least`` bytes or more; a stack scan
    of their common prefixes gives the tree of prefix intervals."""
    size = np.array([len(t) for t in texts], np.int64)
    width = int(size.max(initial=0))
    # No byte of UTF-8 is 255, so 0 is free for what lies beyond the end of a text.
    data = np.frombuffer(b"".join(t + b"\xff" * width for t in texts), np.uint8) + np.uint8(1)
    n = np.maximum(size - least + 1, 0)
    text = np.repeat(np.arange(len(texts)), n)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    if len(text) < 2:
        return
    suffixes = np.lib.stride_tricks.sliding_window_view(data, width)[(np.cumsum(size) - size)[text] + text * width + nth]
    order = np.argsort(suffixes.view(f"S{width}").ravel())
    suffixes, text, nth = suffixes[order], text[order], nth[order]
    same = (suffixes[1:, :least] == suffixes[:-1, :least]).all(1)
    near = np.flatnonzero(same)
    differ = suffixes[near + 1] != suffixes[near]
    prefix = np.zeros(len(text), np.int64)
    prefix[near] = np.where(differ.any(1), differ.argmax(1), size[text[near]] - nth[near])
    # Scan only the suffixes with such a neighbour; between two runs there is a 0.
    busy = np.flatnonzero(np.append(same, False) | np.concatenate([[False], same]))
    text, nth = text[busy], nth[busy]
    places = (np.cumsum(size) - size)[text] + nth
    # The first suffix of a text has no byte before it, which differs from all others.
    before = np.where(nth > 0, data[places + text * width - 1].astype(np.int64), -1 - places)
    for length, first, stop in _diverse_intervals(prefix[busy][:-1].tolist(), before.tolist()):
        yield length, places[first:stop]


def _diverse_intervals(prefix: list[int], before: list[int]) -> Iterator[tuple[int, int, int]]:
    """(length, first, after the last) of the common-prefix intervals of length over 0 whose
    suffixes don't all have the same byte before them."""
    stack: list[list] = []  # length, first, the byte before or None if there are several
    for i, length in enumerate([*prefix, 0]):
        left, byte = i, before[i]
        while stack and stack[-1][0] > length:
            size, left, own = stack.pop()
            byte = own if own == byte else None
            if byte is None:
                yield size, left, i + 1
        if length:
            if stack and stack[-1][0] == length:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == byte else None
            else:
                stack.append([length, left, byte])


def _repeats_in_shard(least: int):
    def search(shard: pa.Table) -> pa.Table:
        texts = shard["bytes"].to_pylist()
        size = np.array([len(t) for t in texts])
        base = np.cumsum(size) - size
        cover = np.zeros(size.sum() + 1, np.int64)
        for length, places in maximal_repeats(texts, least):
            np.add.at(cover, places, 1)
            np.add.at(cover, places + length, -1)
        hit = np.concatenate([[False], np.cumsum(cover[:-1]) > 0, [False]])
        # Runs end with their context; neighbours in the shard come from different places.
        edge = np.zeros(len(hit), bool)
        edge[base + 1] = True
        begin = np.flatnonzero(hit[1:-1] & (~hit[:-2] | edge[1:-1]))
        stop = np.flatnonzero(hit[1:-1] & (~hit[2:] | edge[2:])) + 1
        of = np.searchsorted(base, begin, "right") - 1
        at = shard["start"].to_numpy()[of] - base[of]
        return pa.table({"doc": shard["doc"].to_numpy()[of], "version": shard["version"].to_numpy()[of],
                         "begin": begin + at, "end": stop + at})

    return search


def _cut_out(least: int):
    def cut(rows: dict) -> dict:
        out: dict = {"doc": [], "version": [], "inner": [], "start": [], "bytes": []}
        for doc, version, text, wanted in zip(rows["doc"], rows["version"], rows["text"], rows["wanted"]):
            data = (text or "").encode()
            for w in wanted:
                values = doc, version, w["inner"], w["start"], data[w["start"]:w["start"] + w["windows"] + least - 1]
                for k, v in zip(out, values):
                    out[k].append(v)
        return out

    return cut


def repeated_spans(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(doc, version, begin, end): byte spans of ``docs`` (doc, version, text) inside
    strings of ``least`` bytes that begin at another place too. Spans may overlap."""
    found = map_rows(docs, "inner long, whole long, doc long, version long, start long, windows long, again boolean",
                     _context_rows(least))
    n = shuffle_partitions(docs)
    ranged = found.repartitionByRange(n, *_ORDER).sortWithinPartitions(*_ORDER)
    sifted = staged(ranged.mapInArrow(_sift, "inner long, doc long, version long, start long, windows long, "
                                             "copied boolean, mixed boolean"), "contexts")
    mixed = sifted.where("mixed").select("doc", "version", F.struct("inner", "start", "windows").alias("w"))
    wanted = mixed.groupBy("doc", "version").agg(F.collect_set("w").alias("wanted"))
    cut = staged(map_rows(docs.join(wanted, ["doc", "version"]),
                          "doc long, version long, inner long, start long, bytes binary", _cut_out(least)), "cut")
    # A smallest hash with very many different contexts is cut into parts, and each pair of
    # parts goes to another task. Each such hash has more than _PART contexts, so few do.
    size = cut.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    large = (cut.groupBy("inner").count().where(F.col("count") > _PART)
             .select("inner", F.ceil(F.col("count") / _PART).cast("int").alias("parts")))
    part = F.pmod(F.hash("doc", "start"), F.col("parts"))
    dealt = (cut.join(F.broadcast(large), "inner", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other"))
             .withColumn("shard", F.when(F.col("parts") > 1, F.col("inner"))
                         .otherwise(F.pmod(F.xxhash64("inner"), F.lit(1 + size // SHARD_BYTES)))))
    inside = dealt.select("doc", "version", "start", "bytes", "shard", "i", "j").groupBy("shard", "i", "j").applyInArrow(
        _repeats_in_shard(least), "doc long, version long, begin long, end long")
    whole = sifted.where("copied").select("doc", "version", F.col("start").alias("begin"),
                                          (F.col("start") + F.col("windows") + (least - 1)).alias("end"))
    return whole.union(inside)


def _remove(rows: dict) -> dict:
    out: dict = {"doc": rows["doc"], "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
    for text, spans in zip(rows["text"], rows["spans"]):
        data = (text or "").encode()
        kept, at, runs = [], 0, 0
        for s in sorted((s["begin"], s["end"]) for s in spans or ()):
            if s[0] > at or not runs:
                kept.append(data[at:s[0]])
                runs += 1
            at = max(at, s[1])
        kept.append(data[at:])
        rest = b"".join(kept)
        for k, v in zip(("n_bytes", "n_removed", "n_spans", "kept"), (len(data), len(data) - len(rest), runs, rest)):
            out[k].append(v)
    return out


def remove_repeated_substrings(docs: DataFrame, least: int = LEAST,
                               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs``.

    Texts are UTF-8 bytes, and each byte goes that is inside a string of ``least`` bytes
    that begins at another place too, in this text or another; all such places lose it.
    ``kept`` is what is left. Null texts count as empty; of repeated rows nothing long is
    left; a null id stays null; other columns are ignored."""
    own = docs.select(id_key(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    own = own.select("doc", F.xxhash64("text").alias("version"), "text")
    spans = (repeated_spans(own, least).groupBy("doc", "version")
             .agg(F.collect_set(F.struct("begin", "end")).alias("spans")))
    cut = map_rows(own.join(spans, ["doc", "version"], "left"),
                   "doc long, n_bytes long, n_removed long, n_spans long, kept binary", _remove)
    return cut.select(real_id("doc").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document stand elsewhere too, and a hash of the others."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
