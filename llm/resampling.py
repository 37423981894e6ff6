"""Drawing documents that look like a target corpus, by importance resampling.

Features are hashed runs of one to three words. Each text is brought to words separated by
single blanks and read once, keeping the running CRC-32 at every word boundary. The CRC of
any run then follows from two of them: CRCs are linear over GF(2), so the part before the
run is shifted by the run's length and cancelled, whatever the number of run lengths.
"""

from __future__ import annotations

from functools import partial
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from custpulse.sources.tables import read_table
from llm.common import add_columns, id_key, map_rows, running_total, staged

BUCKETS, LONGEST_RUN = 10_000, 3
_A_TO_Z = range(ord("A"), ord("Z") + 1)
#: Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower case.
_TO_WORDS = bytes(c + 32 if c in _A_TO_Z else c if c >= 0x80 or chr(c).isalnum() else 32 for c in range(256))


def _byte_table() -> np.ndarray:
    """What a zero byte makes of each value of a CRC's lowest byte (polynomial of zlib)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


def _apply(shift: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A shift, as one table for each byte of a CRC, applied to many CRCs."""
    return (shift[0][crc & 255] ^ shift[1][(crc >> 8) & 255] ^ shift[2][(crc >> 16) & 255] ^ shift[3][crc >> 24])


def _shifts() -> np.ndarray:
    """Tables that shift a CRC by 1, 2, 4, ... 2**31 bytes."""
    one = _byte_table()
    every = np.arange(256, dtype=np.uint32)
    steps = [np.stack([one, *(every << np.uint32(8 * k - 8) for k in (1, 2, 3))])]
    for _ in range(31):
        steps.append(np.stack([_apply(steps[-1], table) for table in steps[-1]]))
    return np.stack(steps)


_SHIFTS = _shifts()
#: The same for every length below 64, which nearly all runs have: one look-up each.
_SHORT = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])[None]
for _tables in _SHIFTS[:6]:
    _SHORT = np.concatenate([_SHORT, _apply(_tables, _SHORT)])
_SHORT = np.ascontiguousarray(_SHORT.transpose(1, 0, 2)).reshape(4, -1)


def shifted(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Each CRC as ``n_bytes`` zero bytes after it change it, without the inversions that
    begin and end a CRC: these cancel when two shifted prefixes are combined."""
    row = (n_bytes & 63).astype(np.uint32) << np.uint32(8)
    out = _SHORT[0][row | (crc & 255)]
    for k in (1, 2, 3):
        out ^= _SHORT[k][row | ((crc >> np.uint32(8 * k)) & 255)]
    long = np.flatnonzero(n_bytes > 63)
    for bit in range(6, int(n_bytes.max(initial=0)).bit_length()):
        at = long[(n_bytes[long] >> bit) & 1 == 1]
        out[at] = _apply(_SHIFTS[bit], out[at])
    return out


class RunningCrcs:
    """The CRC-32 of each text's beginning, at the start and at the end of every word."""

    def __init__(self, texts: list):
        after, sizes, self.n_words = [], [], []
        for text in texts:
            words = (text or "").encode().translate(_TO_WORDS).split()
            crc = 0
            after += [crc := crc32(word, crc32(b" ", crc)) for word in words]
            sizes += map(len, words)
            self.n_words.append(len(words))
        self.after, sizes = np.array(after, np.uint32), np.array(sizes, np.int64)
        self.ends = np.cumsum(sizes + 1)
        self.starts = self.ends - sizes
        self.text = np.repeat(np.arange(len(texts)), self.n_words)
        # A word begins after one more blank than the word before it ends with.
        last = np.concatenate([np.zeros(1, np.uint32), self.after])[:len(after)]
        last[np.flatnonzero(np.diff(self.text, prepend=-1))] = 0
        self.before = ~(_SHIFTS[0][0][(~last & 255) ^ ord(" ")] ^ (~last >> np.uint32(8)))

    def of_runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(text, CRC-32) of every run of ``n`` words that lies in one text."""
        first = np.flatnonzero(self.text[:len(self.text) - n + 1] == self.text[n - 1:])
        last = first + n - 1
        return self.text[first], self.after[last] ^ shifted(self.before[first], self.ends[last] - self.starts[first])


def _runs(texts: list, buckets: int, longest: int) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Words of each text, and (text, bucket) of all its features."""
    crcs = RunningCrcs(texts)
    text, crc = map(np.concatenate, zip(*(crcs.of_runs(n) for n in range(1, longest + 1))))
    return crcs.n_words, text, (crc % np.uint32(buckets)).astype(np.int64)


def _count(rows: dict, buckets: int, longest: int) -> dict:
    counts = np.bincount(_runs(rows["text"], buckets, longest)[2], minlength=buckets)
    used = np.flatnonzero(counts)
    return {"bucket": used, "n": counts[used]}


def feature_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS,
                   longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all texts fall into each bucket: a table of ``buckets`` numbers,
    summed inside the tasks first."""
    counts = map_rows(texts.select(F.col(text_col).alias("text")), "bucket int, n long",
                      partial(_count, buckets=buckets, longest=longest)).groupBy("bucket").agg(F.sum("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in counts.collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its smoothed share in the target over that in
    the source, rounded down."""
    s, t = source.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(texts: list, gains: np.ndarray, longest: int) -> dict:
    n_words, text, bucket = _runs(texts, len(gains), longest)
    # In doubles, sums of these whole numbers are exact far beyond any text's length.
    return {"n_words": n_words, "n_features": np.bincount(text, minlength=len(texts)),
            "weight": np.bincount(text, gains[bucket], len(texts)).astype(np.int64)}


def importance_weights(docs: DataFrame, target: DataFrame, text_col: str = "text", target_text_col: str = "text",
                       buckets: int = BUCKETS, longest: int = LONGEST_RUN, keep_text: bool = True) -> DataFrame:
    """``docs`` with n_words, n_features and weight: the sum over a text's features of how
    much more common they are in ``target`` than in ``docs``. Null texts and those without
    words have weight 0; columns with the new names are replaced."""
    gains = bucket_gains(feature_counts(docs, text_col, buckets, longest),
                         feature_counts(target, target_text_col, buckets, longest))
    return add_columns(docs, text_col, "n_words long, n_features long, weight long",
                       partial(_weigh, gains=gains, longest=longest), keep_text)


def _gumbel(id_col: str, seed: int) -> Column:
    """Random noise that depends on seed and id alone. The largest sums of log weight and
    such noise are a draw without replacement by weight."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text") -> DataFrame:
    """``docs`` without texts, with n_words, n_features, weight, score and rank.

    Of the documents with ``least_words`` or more, ``percent`` in a hundred are drawn
    without replacement, likelier the more they resemble ``target``: those with the highest
    scores, ranked 1, 2, 3... All others have no rank. Equal scores go by id, where a
    missing id comes first, and then by row; repeated rows take part each for itself. With
    an empty target or table nothing fails: all weights come from the smoothing alone."""
    row = "_row"
    while row in docs.columns:
        row += "_"
    weighed = importance_weights(docs.drop("score", "rank"), target, text_col, target_text_col, buckets, keep_text=False)
    scored = staged(weighed.withColumn("score", F.col("weight") + _gumbel(id_col, seed))
                    .withColumn(row, F.monotonically_increasing_id()), "weighed")
    able = scored.where(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    numeric = dict(scored.dtypes)[id_col] in ("bigint", "int", "smallint", "tinyint")
    order = able.select((-F.col("score")).alias("_down"), (id_key(id_col) if numeric else F.col(id_col)).alias("_id"),
                        F.col(row).alias("_nth"), F.lit(1).alias("_one"))
    placed = running_total(order, ["_down", "_id", "_nth"], "_one", "_before")
    ranks = placed.where(F.col("_before") < drawn).select(F.col("_nth").alias(row), (F.col("_before") + 1).alias("rank"))
    return scored.join(ranks, row, "left").drop(row)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for their likeness to the benchmark's texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return resample(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
