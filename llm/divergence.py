"""How far the sources of each language differ in their words.

Comparing two sources means adding up a difference over all terms, though most terms are
absent from most sources. What an absent term adds is the same for all of them, so only
corrections for present ones are needed. Terms become paths of a frequent-pattern tree:
the sources that have the term, in order, with its share there. Terms with equal beginnings
share nodes, and the correction for two sources is worked out once for each node and
ancestor, times the number of terms below. The paths are sorted over the cluster, so each
task reads a part of the tree depth first and holds one path of it at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from custpulse.operators.topk import top_k_per_group
from custpulse.sources.tables import read_table
from llm.common import shuffle_partitions, staged

SHARES = 1_000_000_000
_A_TO_Z = range(ord("A"), ord("Z") + 1)
#: Terms are runs of letters and characters beyond ASCII, with A-Z in lower case.
_TO_TERMS = bytes(c + 32 if c in _A_TO_Z else c if c >= 0x80 or chr(c).isalpha() else 32 for c in range(256))
_COUNTED = ["lang", "source", "term", "n", "docs"]
#: Terms of documents that are made into a table, or handed on, at once.
_ROWS = 100_000
#: Terms of documents and sums of source pairs that a task holds before it hands them on.
_TERMS = 2_000_000
_HELD = 1_000_000
#: Nodes of a path that are settled together.
_NODES = 256


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: occurrences and documents. Each source also has a row
    for the empty term, which no text contains."""
    groups: dict[tuple, int] = {}
    terms, counts, owners, sizes = [], [], [], []  # of the documents at hand
    held: list[pa.Table] = []

    def hold() -> None:
        held.append(pa.table({"group": np.repeat(np.array(owners, np.int32), sizes), "term": pa.array(terms, pa.binary()),
                              "n": pa.array(counts, pa.int64())}))
        for values in (terms, counts, owners, sizes):
            values.clear()

    def counted() -> Iterator[pa.RecordBatch]:
        hold()
        summed = pa.concat_tables(held).group_by(["group", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
        summed = summed.sort_by("group")  # a source's rows together take less space in the shuffle
        held.clear()
        langs, sources = (pa.array([g[i] for g in groups], pa.string()) for i in (0, 1))
        none = pa.array([0] * len(groups), pa.int64())
        yield pa.RecordBatch.from_arrays([langs, sources, pa.array([""] * len(groups), pa.string()), none, none], names=_COUNTED)
        for part in summed.to_batches(_ROWS):
            group = part.column("group")
            yield pa.RecordBatch.from_arrays([langs.take(group), sources.take(group), part.column("term").cast(pa.string()),
                                              part.column("n_sum"), part.column("n_count")], names=_COUNTED)
        groups.clear()

    for batch in batches:
        keys = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        for key, text in zip(keys, batch.column("text")):
            found = Counter(text.as_py().encode().translate(_TO_TERMS).split())
            terms.extend(found)
            counts.extend(found.values())
            owners.append(groups.setdefault(key, len(groups)))
            sizes.append(len(found))
            if len(terms) > _ROWS:
                hold()
                if sum(map(len, held)) > _TERMS:
                    yield from counted()
    yield from counted()


def _share(n: str, total: str) -> F.Column:
    """Smoothed share of a term in billionths, rounded down, plus 1; exact for any count."""
    return F.expr(f"1 + (CAST({SHARES} AS DECIMAL(19, 0)) * ({n} + 2)) DIV ({total} + 2 * terms)")


def _apart(p: str, q: str) -> str:
    """SQL for how far two shares are apart, rounded down."""
    return f"((({p}) - ({q})) * (({p}) - ({q})) DIV (({p}) + ({q})))"


def term_shares(docs: DataFrame, least_docs: int = 10, lang_col: str = "lang", source_col: str = "source",
                text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(groups, shares) of the terms that at least ``least_docs`` documents of a language have.

    ``groups`` has a row for each language and source, also those without terms: lang,
    source, terms (kept in the language) and absent (the share of a term that isn't there).
    ``shares`` has lang, source, term, share and overall (that in the whole language) for
    each term a source has. Missing texts, languages and sources count as empty."""
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in
                          ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = staged(texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
                    .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "terms")
    kept = (counts.where("term != ''").groupBy("lang", "term")
            .agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs"))
    present = staged(counts.drop("docs").join(kept, ["lang", "term"]), "kept-terms")
    langs = present.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = present.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = staged(counts.where("term = ''").select("lang", "source").join(langs, "lang", "left")
                    .join(totals, ["lang", "source"], "left").fillna(0, ["terms", "lang_total", "total"])
                    .withColumn("absent", F.when(F.col("terms") > 0, _share("0", "total"))), "sources")
    shares = present.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total").alias("share"), _share("in_lang", "lang_total").alias("overall"),
        "absent")
    return groups.select("lang", "source", "terms", "absent"), staged(shares, "shares")


def _distance(p, q):
    return (p - q) * (p - q) // (p + q)


def _settle_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted paths with their numbers of terms: what pairs of sources that both have a
    term add to their distance, beyond what either adds alone."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])
    codes: dict[tuple, int] = {}
    sums: dict[int, np.ndarray] = {}
    path: list[tuple] = []  # nodes from the root to the one at hand: (lang, source, share, absent)
    # Of each of them: number of its source, both shares, and how many terms end at it.
    code, share, absent, ending = np.zeros((4, 64), np.int64)

    def leave(depth: int) -> None:
        """Settle the nodes from ``depth`` on, which no later path goes through."""
        end = len(path)
        below = np.cumsum(ending[depth:end][::-1])[::-1]
        if depth and end > depth:
            ending[depth - 1] += below[0]
        for at in range(depth, end, _NODES):
            own = slice(at, min(at + _NODES, end))
            p, p0, q, q0 = share[:end], absent[:end], share[own, None], absent[own, None]
            more = _distance(p, q) - _distance(p, q0) - _distance(p0, q) + _distance(p0, q0)
            more *= below[at - depth:own.stop - depth, None]
            for i, values in enumerate(more, at):
                row = sums.get(code[i])
                if row is None or len(row) < len(codes):
                    row = np.zeros(len(codes) + 64, np.int64)
                    if code[i] in sums:
                        row[:len(sums[code[i]])] = sums[code[i]]
                    sums[int(code[i])] = row
                row[code[:i]] += values[:i]
        del path[depth:]

    def totals() -> pa.RecordBatch:
        names = list(codes)
        rows = [(*names[b], names[a][1], int(own[a])) for b, own in sums.items() for a in np.flatnonzero(own)]
        sums.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 4, schema)],
                                          schema=schema)

    for batch in batches:
        for lang, steps, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "path", "n"))):
            new = [(lang, s["source"], s["share"], s["absent"]) for s in steps]
            same = 0
            while same < min(len(path), len(new)) and path[same] == new[same]:
                same += 1
            leave(same)
            if len(new) > len(code):
                code, share, absent, ending = (np.append(x, np.zeros(len(new), np.int64)) for x in (code, share, absent, ending))
            for at, node in enumerate(new[same:], same):
                code[at], share[at], absent[at] = codes.setdefault(node[:2], len(codes)), node[2], node[3]
            ending[same:len(new)] = 0
            ending[len(new) - 1] += n
            path += new[same:]
        if sum(map(len, sums.values())) > _HELD:
            yield totals()
    leave(0)
    yield totals()


def source_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two different sources of a language, in both
    directions: how far their shares are apart, summed over all kept terms."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    # If neither source had any term.
    none = groups.join(other, "lang").where("source != item").select(
        "lang", "source", "item", F.expr(f"coalesce(terms * {_apart('absent', 'item_absent')}, 0)").alias("value"))
    # What the terms of one source add if the other has none; equal shares are taken together.
    levels = shares.groupBy("lang", "source", "share", "absent").agg(F.count("*").alias("n"))
    one = levels.join(other, "lang").where("source != item").groupBy("lang", "source", "item").agg(F.expr(
        f"sum(n * ({_apart('share', 'item_absent')} - {_apart('absent', 'item_absent')}))").alias("value"))
    steps = F.array_sort(F.collect_list(F.struct("source", "share", "absent")))
    paths = shares.groupBy("lang", "term").agg(steps.alias("path")).groupBy("lang", "path").agg(F.count("*").alias("n"))
    both = (paths.repartitionByRange(shuffle_partitions(shares), "lang", "path").sortWithinPartitions("lang", "path")
            .mapInArrow(_settle_paths, "lang string, source string, item string, value long"))
    one, both = staged(one, "one-sided"), staged(both.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "two-sided")

    def turned(rows: DataFrame) -> DataFrame:
        return rows.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    parts = [none, one, turned(one), both, turned(both)]
    return reduce(DataFrame.union, parts).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 10, k: int = 10, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Per language and source: all other sources by their distance (part ``pair``), and the
    ``k`` terms that it has most above the language as a whole (part ``term``).

    One row for each: lang, source, part, item, value and rank (from 1; ties go by item).
    Missing texts, languages and sources count as empty ones, which are groups like others;
    repeated rows count each; other columns are ignored. A language without kept terms has
    distances of 0, and an empty table gives no rows."""
    groups, shares = term_shares(docs, least_docs, lang_col, source_col, text_col)
    above = shares.where("share > overall").select(
        "lang", "source", F.col("term").alias("item"), F.expr(_apart("share", "overall")).alias("value"))
    terms = top_k_per_group(above, ["lang", "source"], [F.desc("value"), F.asc("item")], k)
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    pairs = source_distances(groups, shares).withColumn("rank", F.row_number().over(ranks))
    columns = ["lang", "source", "part", "item", "value", F.col("rank").cast("int").alias("rank")]
    return (pairs.withColumn("part", F.lit("pair")).select(*columns)
            .union(terms.withColumn("part", F.lit("term")).select(*columns)))


def source_divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of every language differ, and by which terms."""
    return source_divergence(read_table(spark, data_dir, "documents").select("lang", "source", "text"))


#: The report by comparing every term of every two sources, for small tables.
SOURCE_DIVERGENCE_SQL = r"""
WITH words AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
flat AS (SELECT doc, lang, source, unnest(terms) AS term FROM words),
kept AS (SELECT lang, term, count(*) AS n FROM flat GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
sizes AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM words),
found AS (SELECT lang, source, term, count(*) AS n FROM flat GROUP BY ALL),
counts AS (SELECT g.lang, g.source, k.term, coalesce(f.n, 0) AS n, k.n AS in_lang FROM groups g JOIN kept k USING (lang)
           LEFT JOIN found f ON f.lang = g.lang AND f.source = g.source AND f.term = k.term),
shares AS (SELECT c.lang, source, term, n,
             CAST(1 + 1000000000 * (CAST(n AS HUGEINT) + 2) // (sum(n) OVER (PARTITION BY c.lang, source) + 2 * v) AS HUGEINT) AS p,
             CAST(1 + 1000000000 * (CAST(in_lang AS HUGEINT) + 2) // (total + 2 * v) AS HUGEINT) AS q
           FROM counts c JOIN sizes s ON c.lang = s.lang),
summed AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
           FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
          FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN summed s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source),
terms AS (SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value
          FROM shares WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
           FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms))
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE part = 'pair' OR rank <= 10"""
