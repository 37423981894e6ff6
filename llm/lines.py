"""Removing lines that repeat across documents.

Line hashes are range-partitioned and sorted by hash, document and position. Each
partition is read as a stream: the first document that holds a line keeps it, all later
ones lose it. Sorting by document too splits a line found everywhere over many
partitions; one row from each end of a partition tells whether its first line began in an
earlier one. The result is a compressed bitmap of kept lines per document, so no text
passes through the sort.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.sources.tables import read_table
from llm.common import id_key, lower_ascii, map_rows, shuffle_partitions, staged

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"
_KEY = ["h1", "h2", "doc", "version", "pos"]
_DROP, _FIRST, _EDGE = 0, 1, 2


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by _KEY: lines whose hash an earlier document has (_DROP), lines
    that may continue from the partition before (_FIRST), and the first document of the
    partition's first and last hash (_EDGE)."""
    schema = pa.schema([("h1", pa.int64()), ("h2", pa.int64()), ("doc", pa.int64()),
                        ("version", pa.int64()), ("pos", pa.int32()), ("kind", pa.int8())])
    held, opening = None, None  # (h1, h2, first document) of the hash at hand and of the first hash

    def rows(columns: list, kind: int) -> pa.RecordBatch:
        arrays = [pa.array(c, f.type) for c, f in zip(columns, schema)]
        return pa.RecordBatch.from_arrays([*arrays, pa.array([kind] * len(columns[0]), pa.int8())], schema=schema)

    for batch in batches:
        h1, h2, doc, version, pos = (batch.column(k).to_numpy() for k in _KEY)
        if not len(h1):
            continue
        new = np.ones(len(h1), bool)
        new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        first = doc[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        if held and held[:2] == (h1[0], h2[0]):
            until = int(new[1:].argmax()) + 1 if new[1:].any() else len(new)
            first[:until] = held[2]
        held = (h1[-1], h2[-1], first[-1])
        opening = opening or (h1[0], h2[0], first[0])
        drop = doc != first
        yield rows([x[drop] for x in (h1, h2, doc, version, pos)], _DROP)
        open_ = ~drop & (h1 == opening[0]) & (h2 == opening[1])
        yield rows([x[open_] for x in (h1, h2, doc, version, pos)], _FIRST)
    for h1, h2, doc in {opening, held} - {None}:
        yield rows([[h1], [h2], [doc], [0], [0]], _EDGE)


def _pack_bitmaps(rows: dict) -> dict:
    maps = []
    for dropped in rows["dropped"]:
        keep = np.ones(max(dropped) // 8 * 8 + 8, np.uint8)
        keep[dropped] = 0
        maps.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
    return {"doc": rows["doc"], "version": rows["version"], "keep": maps}


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 10,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, version, keep) for each document that loses a line.

    A line's key is the line without ASCII white space at its ends and with A-Z in lower
    case. A key of ``min_chars`` code points or more that several documents hold stays in
    the one with the smallest id. ``keep`` is a zlib-compressed bitmap, lowest bit first,
    with 1 for a line that stays; lines after its end stay too. ``doc`` is the id and
    ``version`` a hash of the text: rows that share an id are one document, but each has
    its own bitmap. Rows without an id count as one document that comes first."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(id_key(id_col).alias("doc"), F.xxhash64(text).alias("version"),
                        F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
    keyed = lines.withColumn("key", lower_ascii(F.btrim("line", F.lit(BLANKS))))
    # The constant comes first, as the seed of what follows: so the second hash isn't a
    # function of the first one, and lines are told apart by 128 bits.
    hashed = keyed.where(F.char_length("key") >= min_chars).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc", "version", "pos")
    ranged = hashed.repartitionByRange(shuffle_partitions(docs), *_KEY).sortWithinPartitions(*_KEY)
    marked = staged(ranged.mapInArrow(_mark, "h1 long, h2 long, doc long, version long, pos int, kind byte"), "lines")
    # Two rows at most for each partition.
    begun = (marked.where(F.col("kind") == _EDGE).groupBy("h1", "h2").agg(F.min("doc").alias("begun")))
    late = (marked.where(F.col("kind") == _FIRST).join(F.broadcast(begun), ["h1", "h2"])
            .where(F.col("doc") > F.col("begun")))
    dropped = marked.where(F.col("kind") == _DROP).select("doc", "version", "pos").union(
        late.select("doc", "version", "pos"))
    return map_rows(dropped.groupBy("doc", "version").agg(F.collect_set("pos").alias("dropped")),
                    "doc long, version long, keep binary", _pack_bitmaps)


def _keep_lines(rows: dict) -> dict:
    texts, n_lines, n_dropped = [], [], []
    for text, packed in zip(rows["_text"], rows["_keep"]):
        lines = (text or "").split("\n")
        n_lines.append(len(lines))
        if packed is not None:
            keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), bitorder="little").tolist()
            lines = [x for x, k in zip(lines, keep) if k] + lines[len(keep):]
        texts.append("\n".join(lines))
        n_dropped.append(n_lines[-1] - len(lines))
    return {"_kept": texts, "_n_lines": n_lines, "_n_dropped": n_dropped}


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines removed that :func:`repeated_line_bitmaps` marks, and the
    columns n_lines (before) and n_dropped. Null texts become empty; a text that loses all
    its lines becomes empty, and its row stays. An empty table stays empty."""
    bitmaps = repeated_line_bitmaps(docs, min_chars, id_col, text_col)
    keyed = docs.drop("n_lines", "n_dropped").select(
        "*", id_key(id_col).alias("_doc"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    joined = keyed.drop(text_col).join(
        bitmaps.select(F.col("doc").alias("_d"), F.col("version").alias("_v"), F.col("keep").alias("_keep")),
        (F.col("_doc") == F.col("_d")) & (F.xxhash64("_text") == F.col("_v")), "left")
    kept = map_rows(joined.drop("_d", "_v", "_doc"), "_kept string, _n_lines long, _n_dropped long",
                    _keep_lines, keep=True)
    return kept.select(*[F.col("_kept").alias(c) if c == text_col else F.col(c)
                         for c in docs.columns if c not in ("n_lines", "n_dropped")],
                       F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many repeat an earlier document, and a hash of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                            F.sha2("text", 256).alias("kept_sha256"))
