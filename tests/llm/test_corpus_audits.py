"""Licences, importance resampling and source divergence against direct computations."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from frames import diff_summary, duck_rows, spark_rows
from llm import divergence, licences, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


# ---------------------------------------------------------------- licences

@pytest.mark.parametrize("text, names, freedom", [
    ("MIT", {"mit"}, 1.0),
    ("(MIT OR GPL-3.0-only) AND Apache-2.0 */", {"mit", "gpl", "apache"}, 1.0),
    ("MIT OR GPL-2.0 AND CC-BY-NC-4.0", {"mit", "gpl", "cc-by-nc"}, 1.0),
    ("(MIT OR GPL-2.0) AND CC-BY-NC-4.0", {"mit", "gpl", "cc-by-nc"}, 0.2),
    ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl"}, 0.75),
    ("mit or (", {"mit"}, 1.0),
    ("((((LGPL-2.1+))", {"lgpl"}, 0.5),
    ("MIT AND LicenseRef-own", {"mit", "other"}, 0.0),
])
def test_licence_expressions(text, names, freedom):
    got = licences.evaluate(text)
    assert (set(got[0]), got[1]) == (names, freedom)


@pytest.mark.parametrize("text", ["", "see the file", "OR MIT", ") MIT", "()", "and and", "(" * 100_000])
def test_text_that_is_no_licence_expression(text):
    assert licences.evaluate(text) is None


def test_an_expression_of_any_length_is_read_once():
    got = licences.evaluate(" OR ".join(["(MIT AND GPL-3.0)"] * 50_000))
    assert got[:2] == ({"mit", "gpl"}, 0.5)


def test_licence_places_as_by_comparing_word_lists(spark, texts):
    rng = random.Random(5)
    pool = ["MIT", "license", "License.", "Apache", "general", "Public", "GNU", "lesser", "-", "\n", "é", "x1", "(C)"]
    rows = [(i, " ".join(rng.choices(pool, k=rng.randrange(60)))) for i in range(200)]
    rows += [(900, None), (901, ""), (902, "license: MIT AND mit license"), (903, "mit license " * 20_000), (903, "x")]
    got = licences.scan_licences(texts(rows), keep_text=False)
    assert got.columns == ["doc_id", "source", "keep", "score", "row", "n_words", "statements", "freedom"]
    found = Counter((r.doc_id, r.n_words, tuple((s.text, s.word) for s in r.statements if s.text in licences.MAIN_PHRASES))
                    for r in got.collect())
    want = Counter()
    for i, text in rows:
        words = WORD.findall(lower(text))
        places = [(p, j) for j in range(len(words)) for p in licences.MAIN_PHRASES
                  if words[j:j + len(p.split())] == p.split()]
        want[i, len(words), tuple(places)] += 1
    assert found == want


def test_tags_name_the_licences_of_their_expression(spark, texts):
    got = {r.doc_id: r for r in licences.scan_licences(texts([
        (1, "// SPDX-License-Identifier: (MIT OR Apache-2.0)\ncode"),
        (2, '{"name": "x", "license": "BSD-3-Clause", "files": []}'),
        (3, "License: see the file COPYING"),
        (4, "Text under CC BY-NC-SA 4.0, code under the MIT License."),
    ])).collect()}
    names = {i: sorted({x for s in r.statements for x in s.licences}) for i, r in got.items()}
    assert names == {1: ["apache", "mit"], 2: ["bsd"], 3: [], 4: ["cc-by-nc-sa", "mit"]}
    assert [got[i].freedom for i in (1, 2, 3, 4)] == [1.0, 1.0, 0.0, 0.2]


# ---------------------------------------------------------------- resampling

def features(text, longest=3):
    words = WORD.findall(lower(text))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_crcs_of_runs_follow_from_two_prefixes():
    rng = random.Random(1)
    texts = [None, "", "one", "a b", "x" * 70_000 + " y " + "z" * 63 + " " + "é" * 40]
    texts += [" ".join(rng.choices(["the", "Cat", "sat-on", "ß", "q" * 64, "7"], k=rng.randrange(50))) for _ in range(50)]
    crcs = resampling.RunningCrcs(texts)
    for n in (1, 2, 3, 7):
        owner, crc = crcs.of_runs(n)
        want = [(i, zlib.crc32(f.encode())) for i, t in enumerate(texts) for f in features(t, n)[1] if f.count(" ") == n - 1]
        assert Counter(zip(owner.tolist(), crc.tolist())) == Counter(want)


def test_resampling_as_by_counting_every_feature(spark, texts):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(15, 60)))) for i in range(150)]
    rows += [(500, None), (501, ""), (502, "W1-w2 " * 3_000), (3, rows[3][1]), (None, rows[4][1])]
    target = spark.createDataFrame([(" ".join(vocabulary[:12]),), (" ".join(vocabulary[5:15]),), (None,)], "text string")
    got = resampling.resample(texts(rows), target, percent=20, buckets=97)
    assert "source" in got.columns and "text" not in got.columns

    def counts(all_texts):
        return Counter(zlib.crc32(f.encode()) % 97 for t in all_texts for f in features(t)[1])

    s, t = counts(x for _, x in rows), counts(r.text for r in target.collect())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 97) / ((s[b] + 1) * (t.total() + 97)))) for b in range(97)]
    want = []
    for i, text in rows:
        n, found = features(text)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(f.encode()) % 97] for f in found)
        want.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n >= 20])
    able = sorted((r for r in want if r[4]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    ranks = {id(r): n + 1 for n, r in enumerate(able[:len(able) * 20 // 100])}
    assert (Counter((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in got.collect())
            == Counter((*r[:4], ranks.get(id(r))) for r in want))


def test_resampling_of_empty_tables(spark, texts):
    nothing = texts([])
    assert resampling.resample(nothing, nothing).count() == 0
    assert resampling.resample(texts([(1, "a " * 30)]), nothing, percent=100).first()["rank"] == 1


# ---------------------------------------------------------------- divergence

def labelled(spark, rows):
    return spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)],
                                 "doc_id long, lang string, source string, text string, term string, value int")


def test_divergence_as_by_comparing_all_terms(spark, monkeypatch):
    rng = random.Random(3)
    rows = []
    for lang in ("en", "de", None, ""):
        for source in ("a", "b", "ä", None, "", "c1"):
            common = rng.choices([f"{lang}{c}" for c in "ABcdefghiß"] + ["the", "The"], k=9)
            rows += [(lang, source, " ".join(rng.choices(common, k=rng.randrange(25)))) for _ in range(12)]
    rows += [("en", "big", "word " * 30_000), ("en", "null", None), ("en", "none", ""), ("xx", "s", "rare"), ("xx", "t", "")]
    docs = labelled(spark, rows + rows[:7])
    monkeypatch.setattr(divergence, "_HELD", 3)
    got = spark_rows(divergence.source_divergence(docs))
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    want = duck_rows(con, divergence.SOURCE_DIVERGENCE_SQL)
    assert got == want, diff_summary(got, want)
    assert sum(r[2] == "pair" and r[0] == "xx" and r[4] == 0 for r in got) == 2


def test_a_task_hands_on_each_term_of_a_source_once():
    text = " ".join(map("".join, itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=4)))  # 456,976 made-up terms
    batches = [pa.RecordBatch.from_pydict({"lang": ["en", "en"], "source": ["a", source], "text": [text, "aaaa aaaa"]})
               for source in "ba"]
    got = pa.Table.from_batches(divergence._count_terms(iter(batches)))
    assert got.num_rows == 26 ** 4 + 3  # those of source a, one of source b and an empty one of each
    rows = got.filter(pc.is_in(got["term"], pa.array(["", "aaaa", "zzzz"]))).to_pylist()
    assert {(r["source"], r["term"], r["n"], r["docs"]) for r in rows} == {
        ("a", "", 0, 0), ("b", "", 0, 0), ("a", "aaaa", 4, 3), ("a", "zzzz", 2, 2), ("b", "aaaa", 2, 1)}


def test_divergence_on_real_documents(spark, data_root):
    for folder in ("sf0.001", "odd"):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_root}/{folder}/documents.parquet'")
        got = spark_rows(divergence.source_divergence_report(spark, f"{data_root}/{folder}"))
        want = duck_rows(con, divergence.SOURCE_DIVERGENCE_SQL)
        assert got == want, diff_summary(got, want)


def test_equal_paths_are_settled_once(spark):
    """Terms that all sources have equally often form a single path, whatever their number."""
    rows = [("en", s, " ".join(f"t{chr(97 + i)}" for i in range(20))) for s in "abc" for _ in range(10)]
    groups, shares = divergence.term_shares(labelled(spark, rows))
    assert shares.groupBy("term").agg(F.collect_set("share")).select("collect_set(share)").distinct().count() == 1
    assert {r.value for r in divergence.source_distances(groups, shares).collect()} == {0}


def test_divergence_of_an_empty_table(spark):
    assert divergence.source_divergence(labelled(spark, [])).count() == 0
