"""Language of whole texts by a linear-chain conditional random field over their words.

Each word's features are its character n-grams, with the blanks around it, so that those at
its ends are its affixes, and the word itself as an entry of a learned lexicon. Texts may
switch between languages: transitions are learned from word runs of different languages
spliced together, and forward-backward gives each word its probabilities. A text's
language is the one that most of its words have.
"""

from __future__ import annotations

import re
from functools import lru_cache, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.sources.tables import read_table
from llm.common import add_columns

UNKNOWN = "und"
#: Labelled documents from which the model is fitted, for each language.
SAMPLE_PER_LABEL = 300
_GRAMS, _BUCKET_BITS = (3, 4), 16
_LENGTH, _SEQUENCES, _STEPS = 32, 2_000, 40
_SWITCH = 0.08
#: Code points whose features are found together, few enough for the processor's cache.
_AT_ONCE = 100_000
_LETTER = re.compile(r"[^\W\d_]")
#: ASCII letters and bytes beyond ASCII make words; a line feed ends a line.
_BYTES = bytes(c if c >= 0x80 or chr(c).isalpha() or c == 10 else 32 for c in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _bucket(gram: np.ndarray) -> np.ndarray:
    return ((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BUCKET_BITS)).astype(np.int32)


@lru_cache(maxsize=1)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(size, x, np.uint64), dtype=np.uint64) for x in (_BASE, _INVERSE))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _power_table(1 << max(n - 1, 1 << 17).bit_length())
    return up[:n], down[:n]


class Words:
    """The words of some texts, found in one buffer, with the features of each."""

    def __init__(self, texts: list):
        joined = "\n".join(t.replace("\n", " \n ") if t else "" for t in texts).lower()
        data = np.frombuffer(b" " + joined.encode().translate(_BYTES) + b" " * max(_GRAMS), np.uint8)
        inside = data > 32
        self.starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        self.ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        self.line = np.cumsum(data == 10)[self.starts]
        code = np.where(inside, data, np.uint8(32)).astype(np.uint32)
        n = len(data) - max(_GRAMS) + 1
        self.features = []
        gram, middle = code[:n] + (code[1:n + 1] << np.uint32(8)), inside[1:n + 1].copy()
        for size in range(3, max(_GRAMS) + 1):
            gram = gram + (code[size - 1:n + size - 1] << np.uint32(8 * (size - 1)))
            self.features.append(np.where(middle, _bucket(gram), np.int32(-1)))
            middle &= inside[size - 1:n + size - 1]
        # The word itself: its polynomial hash, from running sums over the buffer.
        up, down = _powers(len(data))
        total = np.concatenate([[np.uint64(0)], np.cumsum(data * up, dtype=np.uint64)])
        self.lexicon = (((total[self.ends] - total[self.starts]) * down[self.starts] * _BASE)
                        >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)

    def __len__(self) -> int:
        return len(self.starts)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """What each word's features say for each label."""
        if not len(self):
            return np.zeros((0, weights.shape[2]), np.float32)
        total = np.zeros((len(self.features[0]), weights.shape[2]), np.float32)
        for table, feature in zip(weights, self.features):
            total += table[feature]
        summed = np.add.reduceat(np.ascontiguousarray(total.T), self.starts - 1, axis=1).T
        return summed + weights[-1][self.lexicon]

    def gradient(self, by_word: np.ndarray) -> np.ndarray:
        """The gradient of the weights from that of the words' scores."""
        of = np.searchsorted(self.starts - 1, np.arange(len(self.features[0])), "right") - 1
        out = []
        for index, rows in [*((f, of) for f in self.features), (self.lexicon, np.arange(len(self)))]:
            ok = index >= 0
            out.append(np.stack([np.bincount(index[ok], g[rows[ok]], (1 << _BUCKET_BITS) + 1)
                                 for g in by_word.T], axis=1))
        return np.stack(out)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, change: np.ndarray,
                     learning: bool = False) -> tuple:
    """Probabilities of each word's label, and (for learning) of each pair of neighbours,
    summed. ``scores`` has the words of all sequences one after the other; ``change`` has
    the score of each transition. All sequences advance together, the longest first."""
    order = np.argsort(-lengths, kind="stable")
    size = lengths[order]
    longest = int(size.max(initial=0))
    active = np.searchsorted(-size, -np.arange(longest), "left")
    # Words by their place in the sequence, so that each step reads neighbours in memory.
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    place = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row = (np.cumsum(active) - active)[place] + np.repeat(rank, lengths)
    local = np.empty_like(scores)
    local[row] = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(change)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ends = np.cumsum(active).tolist()
    counts = active.tolist()
    last = None
    for n, end in zip(counts, ends):
        a = local[end - n:end] if last is None else (last[:n] @ step) * local[end - n:end]
        last = ahead[end - n:end] = a / a.sum(1, keepdims=True)
    pairs = np.zeros_like(step)
    for t in range(longest - 1, 0, -1):
        n, end = counts[t], ends[t]
        b = behind[end - n:end] * local[end - n:end]
        both = b @ step.T
        before = end - n - counts[t - 1]
        if learning:
            a = ahead[before:before + n]
            pairs += (a / (a * both).sum(1, keepdims=True)).T @ b * step
        behind[before:before + n] = both / both.sum(1, keepdims=True)
    chance = (ahead * behind)[row]
    return chance / chance.sum(1, keepdims=True), pairs


class LanguageModel:
    """Weights per feature and label, and the scores of label transitions."""

    def __init__(self, labelled: list[tuple[str, str]]):
        rng = np.random.default_rng(3)
        runs: dict[str, list[str]] = {}
        for text, label in labelled:
            runs.setdefault(label, []).extend(re.findall(r"[^\W\d_]+", text or ""))
        runs = {k: v for k, v in sorted(runs.items()) if v}
        self.labels = list(runs)
        n = len(self.labels)
        self.weights = np.zeros((len(_GRAMS) + 1, (1 << _BUCKET_BITS) + 1, n), np.float32)
        self.change = np.zeros((n, n), np.float32)
        if n:
            self._fit(list(runs.values()), rng)

    def _fit(self, runs: list[list[str]], rng) -> None:
        words, truth = [], []
        while len(words) < _SEQUENCES * _LENGTH:
            label = int(rng.integers(len(runs)))
            at = int(rng.integers(len(runs[label])))
            run = runs[label][at:at + int(rng.geometric(_SWITCH))]
            words += run
            truth += [label] * len(run)
        # One text of letters only gives back the same words.
        found = Words([" ".join(words[:_SEQUENCES * _LENGTH])])
        truth = np.array(truth[:len(found)])
        lengths = np.full(len(found) // _LENGTH, _LENGTH)
        lengths = np.append(lengths, len(found) % _LENGTH)[: len(lengths) + bool(len(found) % _LENGTH)]
        is_true = np.eye(len(runs), dtype=np.float32)[truth]
        inner = np.arange(1, len(truth))
        inner = inner[~np.isin(inner, np.cumsum(lengths))]
        seen = np.zeros_like(self.change)
        np.add.at(seen, (truth[inner - 1], truth[inner]), 1)
        square, square_change = np.full(self.weights.shape, 1e-8, np.float32), 1e-8
        for _ in range(_STEPS):
            chance, pairs = forward_backward(found.scores(self.weights), lengths, self.change, True)
            up = found.gradient((is_true - chance) / len(truth)).astype(np.float32) - 1e-7 * self.weights
            square += up * up
            self.weights += 0.1 * up / np.sqrt(square)
            up = (seen - pairs) / len(truth)
            square_change = square_change + up * up
            self.change += (0.2 * up / np.sqrt(square_change)).astype(np.float32)
        self.weights[:, -1] = 0

    def predict(self, texts: list) -> tuple[list[str], list[float]]:
        """Language and its share of the words' probability for each text."""
        labels, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        told = [i for i, t in enumerate(texts) if t and _LETTER.search(t)] if self.labels else []
        if not told:
            return labels, scores
        scores_of, lengths, owners, part, held = [], [], [], [], 0
        for n, i in enumerate(told):
            part.append(texts[i])
            held += len(texts[i])
            if held < _AT_ONCE and n < len(told) - 1:
                continue
            words = Words(part)
            # Line numbers at which each text begins.
            first = np.cumsum([0] + [t.count("\n") + 1 for t in part])
            scores_of.append(words.scores(self.weights))
            lengths.append(np.unique(words.line, return_counts=True)[1])
            owners.append(np.searchsorted(first, words.line, "right") + n - len(part))
            part, held = [], 0
        chance, _ = forward_backward(np.concatenate(scores_of), np.concatenate(lengths), self.change)
        owner = np.concatenate(owners)
        share = np.stack([np.bincount(owner, c, len(told)) for c in chance.T], axis=1)
        share /= np.maximum(share.sum(1, keepdims=True), 1e-12)
        for i, row in zip(told, share):
            labels[i], scores[i] = self.labels[int(row.argmax())], min(1.0, float(row.max()))
        return labels, scores


def fit_languages(labelled: DataFrame, per_label: int = SAMPLE_PER_LABEL, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Fit the model on ``per_label`` documents of each label, chosen by a hash of their
    ids; rows without a label or text teach nothing. Labels must be few. Of the words of these
    documents, _SEQUENCES * _LENGTH (64,000) are drawn for the fit."""
    known = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"))
    labels = [r.label for r in known.select("label").distinct().collect()]
    # The first by hash of each label: every task hands on no more than that many.
    picks = [known.select("id", "label").where(F.col("label") == x).orderBy(F.xxhash64("id"), "id").limit(per_label)
             for x in labels]
    if not picks:
        return LanguageModel([])
    chosen = reduce(DataFrame.union, picks)
    rows = known.join(F.broadcast(chosen.distinct()), ["id", "label"]).select("text", "label")
    return LanguageModel(sorted((r.text, r.label) for r in rows.collect() if r.text))


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      keep_text: bool = True) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1). A text that is null or has no letter is
    ``und`` with score 0; repeated rows get the same answer; columns with the new names
    are replaced."""
    def predict(texts: list) -> dict:
        return dict(zip(("lang_pred", "score"), model.predict(texts)))

    return add_columns(docs, text_col, "lang_pred string, score double", predict, keep_text, part_bytes=8 << 20)


def held_out():
    """One document in five, by its id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four in five."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    return predict_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model, keep_text=False).select(
        "doc_id", "held_out", "lang_pred", "score")
