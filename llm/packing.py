"""Packing documents into fixed-length training sequences along a space-filling curve.

Every document's hashed token counts are projected to three dimensions and become one
position on a Hilbert curve, so documents with similar words lie close together. Documents
are laid end to end in curve order, and the line is cut every ``length`` tokens: each
sequence holds neighbours, and only the last one can need padding.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.sources.tables import read_table
from llm.common import map_rows, running_total, staged
from llm.wordids import word_ids

AXES, BITS = 3, 16
_HASHED = 4096


def hilbert_key(points: np.ndarray) -> np.ndarray:
    """Position on the Hilbert curve of integer ``points`` (rows of AXES numbers below
    2**BITS), after J. Skilling, "Programming the Hilbert curve" (2004)."""
    x = points.astype(np.int64).T.copy()
    q = 1 << (BITS - 1)
    while q > 1:
        p = q - 1
        for i in range(AXES):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, AXES):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (BITS - 1)
    while q > 1:
        flip ^= np.where((x[AXES - 1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(BITS - 1, -1, -1):
        for i in range(AXES):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def _projection(n_ids: int) -> np.ndarray:
    """Per token id, what one occurrence adds on each axis: its hash bucket's random signs."""
    signs = np.random.default_rng(17).choice(np.float32([-1, 1]), (_HASHED, AXES))
    return signs[(np.arange(n_ids, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)]


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, n_ids, curve): the token ids of each whole text and then ``end_id``,
    as little-endian unsigned 32-bit bytes, their number, and the place on the curve.
    A null text counts as empty, so it has ``end_id`` alone."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()

    def encode(rows: dict) -> dict:
        words = word_ids(tokenizer)
        if not hasattr(words, "axes"):
            words.axes = _projection(max(words.tokenizer.get_vocab_size(), end_id + 1))
        end = np.array([end_id], "<u4").tobytes()
        ids = [words.encode(t or "") + end for t in rows["text"]]
        sums = np.stack([words.axes[np.frombuffer(x, "<u4")].sum(0) for x in ids])
        unit = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        curve = hilbert_key(np.clip((unit + 1) * (1 << (BITS - 1)), 0, (1 << BITS) - 1))
        return {"doc_id": rows["doc_id"], "ids": ids, "n_ids": [len(x) // 4 for x in ids], "curve": curve}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                    f"doc_id {kind}, ids binary, n_ids long, curve long", encode)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all rows of ``docs`` into sequences of ``length`` tokens.

    One row for each piece of a document: doc_id, start (the document's tokens before the
    piece), length, ids (its tokens, little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset (where it begins there). Null texts count as empty, repeated
    rows and ids are packed each for itself, other columns are ignored, and an empty
    table gives no rows."""
    encoded = staged(encode_documents(docs, tokenizer_path, end_id, id_col, text_col)
                     .withColumn("row", F.monotonically_increasing_id()), "encoded")
    placed = running_total(encoded.select("row", "curve", "n_ids"), ["curve", "row"], "n_ids", "position")
    first = F.floor(F.col("position") / length)
    last = F.floor((F.col("position") + F.col("n_ids") - 1) / length)
    begin = F.greatest(F.col("sequence_id") * length, F.col("position"))
    end = F.least((F.col("sequence_id") + 1) * length, F.col("position") + F.col("n_ids"))
    return (encoded.drop("curve", "n_ids").join(placed.drop("curve"), "row")
            .withColumn("sequence_id", F.explode(F.sequence(first, last)))
            .select("doc_id", (begin - F.col("position")).alias("start"), (end - begin).alias("length"),
                    F.substring("ids", ((begin - F.col("position")) * 4 + 1).cast("int"),
                                ((end - begin) * 4).cast("int")).alias("ids"),
                    F.col("n_ids").alias("doc_tokens"), "sequence_id",
                    (begin - F.col("sequence_id") * length).alias("offset")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
