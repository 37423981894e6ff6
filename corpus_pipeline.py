"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what the next one works on; the first
four return the columns of ``documents``, the last one the pieces of the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.sources.tables import read_table
from llm.common import staged
from llm.contamination import benchmark_matches, is_contaminated
from llm.language import UNKNOWN, fit_languages, held_out, predict_languages
from llm.lines import drop_repeated_lines
from llm.packing import packed_pieces
from llm.simhash import near_duplicates


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told. Those that switch between languages stay,
    however small the share of the largest one."""
    predicted = predict_languages(docs, fit_languages(docs.where(~held_out())))
    return predicted.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one has."""
    return (drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, where a missing
    id comes before all others, and the first of several rows with that id."""
    # Ids may be missing or repeated; the number of a stored row is neither.
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    members = staged(rows.select("_row", "doc_id").join(groups, "_row"), "group-members")
    first = (members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first"), F.count("*").alias("n"))
             .where("n > 1"))
    # Most documents have no copy: those to leave out are the shorter list.
    copies = members.join(first, "component_id").where("_row != first._row").select("_row")
    return rows.join(staged(copies, "copies"), "_row", "left_anti").select(*docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    return benchmark_matches(docs, read_table(spark, data_dir, "benchmark")).where(~is_contaminated()).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("language", in_known_language),
    ("repeated lines", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark text", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each reads what the one before has written."""
    docs = read_table(spark, data_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if i < len(STAGES) - 1:
            docs = staged(docs, name.replace(" ", "-"))
    return docs
