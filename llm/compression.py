"""Quality rules on how well a text compresses.

Text that says the same again and again compresses far better than prose of its length;
encoded or random characters hardly compress. Both the whole text and its fixed-size
chunks are compressed with zstandard, and the ratios are held against limits that depend
on the length, because short texts always compress less. The limits come from the ratios
of all documents that don't repeat themselves: what lies far outside those that most texts
of a length have isn't prose.
"""

from __future__ import annotations

from functools import partial
from itertools import count, groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.sources.tables import read_table
from llm.common import map_rows

#: Ratio of prose by length in bytes: (length, least, most); between them it is interpolated.
#: These hold for tables with too few texts to learn from.
BANDS = ((200, 1.05, 2.3), (1_000, 1.3, 2.7), (4_000, 1.5, 3.1), (16_000, 1.6, 3.6), (100_000, 1.7, 4.5))
CHUNK = 4_000
#: A text fails if more than this share of its chunks do.
BAD_CHUNKS = 0.25
#: Different texts from which the spread and the middle of the ratios at one length are
#: learned, at least.
LEAST_TEXTS, LEAST_FOR_MIDDLE = 200, 25
#: Interquartile ranges between the quartiles and the limits: Tukey's bounds for far outliers.
FAR_OUT = 3
#: Beyond the lengths of the texts learned from, limits widen by this with each doubling.
WIDER = 0.2
#: Steps per doubling of the length and per unit of the ratio in which texts are counted.
_LENGTHS, _RATIOS, _LARGEST = 8, 200, 20
_SYMBOLS, _BLANKS = b"#*$%&|<>", b" \t\n\x0b\x0c\r"


def within_band(n_bytes: np.ndarray, n_packed: np.ndarray, bands: tuple = BANDS) -> np.ndarray:
    """Whether texts of these sizes before and after compression look like prose. Texts
    shorter than the first length of ``BANDS`` always do."""
    at, least, most = zip(*bands)
    n_bytes, ratio = np.asarray(n_bytes), np.asarray(n_bytes) / np.maximum(n_packed, 1)
    at, size = np.log2(at), np.log2(np.maximum(n_bytes, 1))
    return (n_bytes < BANDS[0][0]) | ((ratio >= np.interp(size, at, least)) & (ratio <= np.interp(size, at, most)))


def _packer():
    import zstandard
    pack = zstandard.ZstdCompressor(level=3).compress
    return lambda data: len(pack(data))


def _count_ratios(rows: dict, min_words: int = 50) -> dict:
    """Length and ratio, in steps, of each text that holds the base rules (part 0) and of each
    of its chunks."""
    packed, out = _packer(), {"copy": [], "part": [], "length": [], "ratio": []}
    for text, copy in zip(rows["text"], rows["copy"]):
        data = (text or "").encode()
        words = data.split()
        if len(words) < min_words or 2 * repeated_window_words(words) > len(words):
            continue
        parts = [data]
        if len(data) > CHUNK:
            parts += [data[i:i + CHUNK] for i in range(0, len(data), CHUNK)]
        for nth, part in enumerate(parts):
            if len(part) >= BANDS[0][0]:
                ratio = min(len(part) / packed(part), _LARGEST)
                for k, v in zip(out, (copy, nth, int(np.log2(len(part)) * _LENGTHS), int(ratio * _RATIOS))):
                    out[k].append(v)
    return out


def _quartiles(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    total = np.cumsum(n[order])
    return values[order][np.searchsorted(total, np.array([0.25, 0.5, 0.75]) * total[-1])]


def _by_length(length: np.ndarray, n: np.ndarray, least: int) -> list[np.ndarray]:
    """Indexes of neighbouring lengths, taken together until they have ``least`` texts."""
    groups, held = [[]], 0
    for _, same in groupby(range(len(length)), key=lambda i: length[i]):
        if held >= least:
            groups.append([])
            held = 0
        same = list(same)
        groups[-1] += same
        held += int(n[same].sum())
    if held < least and len(groups) > 1:
        groups[-2] += groups.pop()
    return [np.array(g) for g in groups]


def bands_from_counts(counts: list[tuple[int, int, int]]) -> tuple:
    """Limits like ``BANDS`` from (length, ratio, number of texts), both in steps.

    The spread is that around the middle ratio of each length, and counts as no less than
    it usually is, so that many versions of one text don't make limits narrow."""
    if sum(c[2] for c in counts) < LEAST_TEXTS:
        return BANDS
    length, ratio, n = np.array(sorted(counts), np.int64).T
    size, ratio = (length + 0.5) / _LENGTHS, (ratio + 0.5) / _RATIOS
    middle = [(_quartiles(size[g], n[g])[1], _quartiles(ratio[g], n[g])[1])
              for g in _by_length(length, n, LEAST_FOR_MIDDLE)]
    at, usual = np.array(middle).T
    apart = ratio - np.interp(size, at, usual)
    spread = np.array([(_quartiles(size[g], n[g])[1], *_quartiles(apart[g], n[g])[[0, 2]])
                       for g in _by_length(length, n, LEAST_TEXTS)]).T
    reach = FAR_OUT * np.maximum(spread[2] - spread[1], np.median(spread[2] - spread[1]))
    least = usual + np.interp(at, spread[0], spread[1] - reach)
    most = usual + np.interp(at, spread[0], spread[2] + reach)
    # Lengths beyond those known: ratios fall towards short texts and rise towards long ones.
    return ((2 ** (at[0] - 10), least[0] - 10 * WIDER, most[0]), *zip(2 ** at, least, most),
            (2 ** (at[-1] + 20), least[-1], most[-1] + 20 * WIDER))


def learn_bands(texts: DataFrame, min_words: int = 50, text_col: str = "text") -> tuple:
    """Limits from the ratios of all different texts that hold the base rules, and of all
    their chunks. Only their counts by length and ratio, a table of bounded size, leave the cluster."""
    steps = map_rows(texts.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("copy")),
                     "copy long, part int, length int, ratio int", partial(_count_ratios, min_words=min_words))
    counts = steps.distinct().groupBy("length", "ratio").count().collect()
    return bands_from_counts([tuple(r) for r in counts])


def repeated_window_words(words: list, size: int = 3) -> int:
    """Number of words inside windows of ``size`` words that are found more than once."""
    if len(words) <= size:
        return 0
    number: dict = {}
    fresh = count()
    ids = np.fromiter((number[w] if w in number else number.setdefault(w, next(fresh)) for w in words),
                      np.int64, len(words))
    key = ids[:-size + 1]
    for i in range(1, size):
        # Numbered anew each time, so that the key can't overflow however long the text is.
        key = key * len(number) + ids[i:len(ids) - size + 1 + i]
        if i < size - 1 and len(number) > 1 << 20:
            key = np.unique(key, return_inverse=True)[1]
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    hit = np.zeros(len(ids), bool)
    for i in range(size):
        hit[i:len(again) + i] |= again
    return int(hit.sum())


def _measure(rows: dict, bands: tuple = BANDS) -> dict:
    packer = _packer()
    out: dict = {k: [] for k in ("_n_words", "_word_chars", "_n_symbols", "_n_dup_lines", "_n_repeat_words",
                                 "_ratio", "_bad_chunks", "_in_band")}
    for text in rows["_text"]:
        text = text or ""
        data = text.encode()
        words = data.split()
        lines = [x for x in text.split("\n") if x.strip(_BLANKS.decode())]
        chunks = [data[i:i + CHUNK] for i in range(0, len(data), CHUNK)]
        packed = packer(data)
        good = within_band([len(c) for c in chunks], [packer(c) for c in chunks], bands)
        bad = 1 - float(np.mean(good)) if chunks else 0.0
        for k, v in zip(out, (len(words), len(text) - (len(data) - len(data.translate(None, _BLANKS))),
                              len(data) - len(data.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
                              repeated_window_words(words), len(data) / packed, bad,
                              bool(within_band(len(data), packed, bands)) and bad <= BAD_CHUNKS)):
            out[k].append(v)
    return out


def compression_verdicts(docs: DataFrame, min_words: int = 50, text_col: str = "text") -> DataFrame:
    """``docs`` with word and repetition counts, the compression ratio, and ``kept``.

    Words are runs without ASCII white space. ``base_failed``: fewer than ``min_words``
    words, or more than half of them in repeated three-word windows. ``kept``: the base
    rules hold and the ratios are within the limits learned from ``docs``: from whole texts and
    all their chunks. With fewer than LEAST_TEXTS of these, BANDS holds instead. Null texts count as empty and fail;
    repeated rows are judged each for itself; columns with the names of new ones are
    replaced."""
    schema = ("_n_words long, _word_chars long, _n_symbols long, _n_dup_lines long, _n_repeat_words long, "
              "_ratio double, _bad_chunks double, _in_band boolean")
    new = [c.split()[0] for c in schema.split(", ")]
    judged = map_rows(docs.select("*", F.col(text_col).alias("_text")), schema,
                      partial(_measure, bands=learn_bands(docs, min_words, text_col)), keep=True)
    failed = (F.col("_n_words") < min_words) | (100 * F.col("_n_repeat_words") > 50 * F.col("_n_words"))
    taken = {c[1:] for c in new} | {"base_failed", "kept"}
    return judged.select(*[c for c in docs.columns if c not in taken],
                         *[F.col(c).alias(c[1:]) for c in new if c != "_in_band"],
                         failed.alias("base_failed"), (~failed & F.col("_in_band")).alias("kept"))


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict of the compression bands for every document."""
    return compression_verdicts(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "ratio", "bad_chunks")
