"""Token counts of sections and fields from one encoding of the whole text.

A text's tokens depend on what stands around them, so counting each section by itself
gives sums that differ from the document's. Here each document is encoded once; its
tokens' spans are joined to the sections' spans, and a token that crosses a boundary is
given to one section by a stated rule. The counts add up to the document's tokens.
"""

from __future__ import annotations

import base64
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.sources.tables import read_table
from llm.common import map_rows

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("most", "first", "last")
_LOADED: dict[int, tuple] = {}


def _encoder(ranks: bytes) -> tuple:
    """The worker's encoder and the byte length of each token id."""
    import tiktoken
    key = hash(ranks)
    if key not in _LOADED:
        by_bytes = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        lengths = np.zeros(max(by_bytes.values()) + 1, np.int64)
        for token, i in by_bytes.items():
            lengths[i] = len(token)
        _LOADED[key] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=by_bytes,
                                         special_tokens={}), lengths
    return _LOADED[key]


def allocate(token_ends: np.ndarray, section_ends: np.ndarray, rule: str = "most") -> np.ndarray:
    """The section of each token; both lists of ends cover the same bytes without gaps.

    ``first``: the section with the token's first byte; ``last``: with its last byte;
    ``most``: with most of its bytes, of several the earliest."""
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends - 1, "right")
    if rule == "first":
        return first
    if rule == "last":
        return last
    best = first.copy()
    for i in np.flatnonzero(first != last):
        cuts = np.clip(section_ends[first[i]:last[i] + 1], None, token_ends[i])
        best[i] = first[i] + int(np.diff(cuts, prepend=starts[i]).argmax())
    return best


def count_by_field(rows: DataFrame, fields: list[str], ranks_path: str, rule: str = "most",
                   separator: str = "\n") -> DataFrame:
    """Append ``n_tokens`` (one number per field, in order) to ``rows``: the non-null
    ``fields``, joined by ``separator``, are encoded as one text. A separator belongs to
    the field before it. A null field has 0 tokens."""
    columns = [F.col(f).cast("string").alias(f"_f{i}") for i, f in enumerate(fields)]
    out = rows.drop("n_tokens").select("*", *columns)
    counted = _counts(out, ranks_path, rule,
                      lambda r: [_parts(v, separator) for v in zip(*[r[f"_f{i}"] for i in range(len(fields))])])
    return counted.drop(*[f"_f{i}" for i in range(len(fields))]).withColumnRenamed("_n_tokens", "n_tokens")


def _parts(values: tuple, separator: str) -> list[str]:
    last = max((i for i, v in enumerate(values) if v is not None), default=-1)
    return ["" if v is None else v + separator * (i < last) for i, v in enumerate(values)]


def count_by_line(docs: DataFrame, ranks_path: str, rule: str = "most",
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, section, start, end, n_tokens): tokens of each line of each text.

    A section is a line with its line feed; ``start`` and ``end`` are code points. Null
    and empty texts have one section of 0 tokens, so each row of ``docs`` is in the result;
    repeated rows are counted each for itself, and other columns are ignored."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))

    def lines(rows: dict) -> list[list[str]]:
        return [_parts(tuple(t.split("\n")), "\n") for t in rows["_text"]]

    counted = _counts(docs, ranks_path, rule, lines)
    return (counted.select("doc_id", F.posexplode(F.arrays_zip("_ends", "_n_tokens")).alias("section", "s"),
                           F.col("_ends").alias("ends"))
            .select("doc_id", "section",
                    F.when(F.col("section") == 0, F.lit(0).cast("long"))
                    .otherwise(F.get("ends", F.col("section") - 1)).alias("start"),
                    F.col("s._ends").alias("end"), F.col("s._n_tokens").alias("n_tokens")))


def _counts(df: DataFrame, ranks_path: str, rule: str, split) -> DataFrame:
    """Append _ends (code points) and _n_tokens of the parts ``split`` makes of each row."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_path, "rb") as f:
        ranks = f.read()

    def count(rows: dict) -> dict:
        encoding, lengths = _encoder(ranks)
        all_ends, counts = [], []
        for parts in split(rows):
            tokens = np.array(encoding.encode_ordinary("".join(parts)), np.int64)
            section_ends = np.cumsum([len(p.encode()) for p in parts])
            owner = allocate(np.cumsum(lengths[tokens]), section_ends, rule) if len(tokens) else tokens
            counts.append(np.bincount(owner, minlength=len(parts)))
            all_ends.append(np.cumsum([len(p) for p in parts]))
        return {"_ends": all_ends, "_n_tokens": counts}

    return map_rows(df, "_ends array<long>, _n_tokens array<long>", count, keep=True)


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document; a document's lines add up to its tokens."""
    return count_by_line(read_table(spark, data_dir, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
