"""Licences that texts name, by an Aho-Corasick search and a parser of licence expressions.

One automaton holds the words of all notice phrases and identifier tags, so a text is read
once however many there are. What follows a tag is a licence expression such as
``(MIT OR Apache-2.0) AND GPL-2.0 WITH Classpath-exception-2.0``; a shunting-yard parser
evaluates it to the licences it names and to how freely they let the text be used.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.sources.tables import read_table
from llm.common import add_columns

#: How freely text under each licence may be used: 1 with attribution at most, 0.5 if
#: derived works must stay under it, 0.2 if some uses are forbidden.
FREEDOM = {
    "agpl": 0.5, "apache": 1.0, "artistic": 1.0, "bsd": 1.0, "bsl": 1.0, "cc-by": 1.0, "cc-by-nc": 0.2,
    "cc-by-nc-nd": 0.2, "cc-by-nc-sa": 0.2, "cc-by-nd": 0.2, "cc-by-sa": 0.5, "cc0": 1.0, "epl": 0.5, "gfdl": 0.5,
    "gpl": 0.5, "isc": 1.0, "lgpl": 0.5, "mit": 1.0, "mpl": 0.5, "unlicense": 1.0, "zlib": 1.0,
}
OTHER = "other"
#: Short notices whose places are also counted by themselves.
MAIN_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices in the words of the licences or of those who apply them.
PHRASES = MAIN_PHRASES | {
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "artistic license": "artistic",
    "bsd license": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "creative commons zero": "cc0",
    "cc0 1 0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
}
#: Fields whose value is a licence expression.
TAGS = ("spdx license identifier", "license expression", "license")

_A_TO_Z = range(ord("A"), ord("Z") + 1)
#: Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower case.
_TO_WORDS = bytes(c + 32 if c in _A_TO_Z else c if c >= 0x80 or chr(c).isalnum() else 32 for c in range(256))
_VALUE = re.compile(r"""["']?[ \t]*:[ \t]*["']?""")
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_BINDS = {"or": 1, "and": 2, "with": 3}


def licence_of(identifier: str) -> str:
    """The licence that a version's identifier belongs to: gpl for GPL-2.0-only."""
    parts = identifier.lower().rstrip("+").split("-")
    for n in range(min(len(parts), 4), 0, -1):
        if "-".join(parts[:n]) in FREEDOM:
            return "-".join(parts[:n])
    return OTHER


def _combine(operator: str, left: tuple, right: tuple) -> tuple:
    if operator == "with":  # an exception loosens the licence
        return left[0], (1 + left[1]) / 2
    return left[0] | right[0], (min if operator == "and" else max)(left[1], right[1])


def evaluate(text: str, at: int = 0) -> tuple[frozenset, float, int] | None:
    """The licences named by the expression that begins at ``at``, how free it is, and where
    it ends: ``and`` needs both sides, ``or`` lets the user choose. The expression reaches as
    far as it can be read; None if it names no known licence."""
    values, waiting, depth, end, operand_next = [], [], 0, at, True

    def apply(least: int) -> None:
        while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= least:
            right = values.pop()
            values.append(_combine(waiting.pop(), values.pop(), right))

    while token := _TOKEN.match(text, at):
        word = token[1].lower()
        if (word == "(" or word not in _BINDS and word != ")") != operand_next or word == ")" and not depth:
            break
        if word == "(":
            waiting.append(word)
            depth += 1
        elif word == ")":
            apply(0)
            waiting.pop()
            depth -= 1
        elif word in _BINDS:
            apply(_BINDS[word])
            waiting.append(word)
            operand_next = True
        else:
            name = licence_of(word)
            values.append((frozenset([name]), FREEDOM.get(name, 0.0)))
            operand_next = False
        at = token.end()
        if not operand_next:
            end = at
    while operand_next and waiting and waiting.pop() == "(":
        pass  # what the text breaks off after: open brackets, then one operator
    waiting = [w for w in waiting if w != "("]
    apply(0)
    return (*values[0], end) if values and values[0][0] != {OTHER} else None


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick
    found = ahocorasick.Automaton()
    for phrase in {*PHRASES, *TAGS}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def licence_statements(text: str | None) -> tuple[int, list[dict]]:
    """Number of words, and each phrase or expression with the word at which it begins."""
    data = (text or "").encode()
    spaced = data.translate(_TO_WORDS)
    words = spaced.split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    found, at, word, ends, plain = [], 0, 0, None, ""
    for last, phrase in _automaton().iter(joined):
        first = last - len(phrase) - 1
        # Matches come by their ends, so a longer one may begin before the one at hand.
        word += joined.count(" ", at, first) if first >= at else -joined.count(" ", first, at)
        at = first
        if phrase in PHRASES:
            name = PHRASES[phrase]
            if found and found[-1]["word"] == word and phrase.startswith(found[-1]["text"]):
                found.pop()  # the beginning of this phrase, which names another licence
            found.append({"text": phrase, "licences": [name], "freedom": FREEDOM[name], "word": word})
        if phrase in TAGS:
            if ends is None:
                inside = np.frombuffer(spaced + b" ", np.uint8) != 32
                ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
                plain = data.decode("latin-1")
            value = _VALUE.match(plain, int(ends[word + phrase.count(" ")]))
            if value and (read := evaluate(plain, value.end())):
                found.append({"text": plain[value.end():read[2]].strip(), "licences": sorted(read[0]),
                              "freedom": read[1], "word": word})
    return len(words), found


def _scan(texts: list) -> dict:
    sizes, found = zip(*map(licence_statements, texts)) if texts else ((), ())
    return {"n_words": sizes, "statements": found,
            "freedom": [min((s["freedom"] for s in f), default=0.0) for f in found]}


def scan_licences(docs: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with n_words, statements and freedom.

    A statement is a notice phrase or a licence expression after a tag: its text, licences,
    freedom and first word (from 0). All statements of a text hold together, so its
    ``freedom`` is that of the strictest one, and 0 where nothing is stated. Null and empty
    texts have no words; repeated rows are read each for itself; columns with the new names
    are replaced; an empty table stays empty."""
    return add_columns(docs, text_col, "n_words long, statements array<struct<text: string, licences: array<string>, "
                                       "freedom: double, word: long>>, freedom double", _scan, keep_text)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names, and where the main notices stand."""
    found = scan_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False)
    main = F.filter("statements", lambda s: s.text.isin(*MAIN_PHRASES))

    def labels(statements):
        return F.array_join(F.array_sort(F.array_distinct(F.flatten(F.transform(statements, lambda s: s.licences)))), ",")

    places = F.transform(main, lambda s: s.word)
    return found.select("doc_id", "n_words", F.size(main).cast("long").alias("n_base"),
                        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        labels(main).alias("base_labels"), labels(F.col("statements")).alias("labels"),
                        F.col("freedom").alias("score"))
