"""Main text of web pages by wrapper induction.

Pages of one host come from few templates. Every page becomes a tree of its block elements,
in which runs of alike siblings are one node. Each tree is aligned with its host's reference
page by simple tree matching (W. Yang, 1991). Nodes whose text is the same on nearly all
pages that are otherwise different are the host's template; what varies is content, unless
its element says that it is a menu, an advert, a form, comments or the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Generator
from functools import lru_cache
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.sources.tables import read_table
from llm.common import map_rows, staged

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role|style|aria-hidden|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
#: Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
_BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre
    section select summary table tbody td tfoot th thead tr ul""".split())
#: An element that begins closes an open one of these, down to the nearest of their parents.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}
_VOID = {"hr"}
_NOT_TEXT = {"head", "nav", "aside", "footer", "form", "fieldset", "select", "dialog", "menu"}
#: Words in classes, ids and roles of elements around the article.
_BESIDE = set("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice popup promo
    promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split())
#: Pages that must hold a text at the same place, and their share, for it to be template.
LEAST_PAGES, SHARE = 5, 0.9


class Page:
    """The blocks of text of a page in order, and the tree of its block elements."""

    def __init__(self, markup: str | None):
        self.tree: list = ["", [], False, False]  # label, children, beside the article, in an article
        self.texts: list[tuple[str, list]] = []
        self._open, self._held = [self.tree], []
        self._n_open: Counter = Counter()
        self._read(markup or "")

    def _flush(self) -> None:
        text = " ".join(html.unescape("".join(self._held)).split())
        self._held = []
        if text:
            self.texts.append((text, self._open[-1]))

    def _read(self, markup: str) -> None:
        at = 0
        while m := _TAG.search(markup, at):
            self._held.append(markup[at:m.start()])
            at = m.end()
            tag = (m[2] or "").lower()
            if tag in _RAW and not m[1]:
                end = re.compile(rf"</{tag}\s*>", re.I).search(markup, at)
                at = end.end() if end else len(markup)
            elif tag in _BLOCKS:
                self._flush()
                self._close(tag) if m[1] else self._begin(tag, m[3])
            elif tag == "br":
                self._held.append(" ")
        self._held.append(markup[at:])
        self._flush()

    def _leave(self, i: int) -> None:
        self._n_open.subtract(node[0].split(".")[0] for node in self._open[i:])
        del self._open[i:]

    def _close(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0].split(".")[0] == tag:
                self._leave(i)
                return

    def _begin(self, tag: str, rest: str) -> None:
        closed, until = _CLOSES.get(tag, ({"p"}, _BLOCKS - {"p"}))
        for i in range(len(self._open) - 1, 0, -1):
            name = self._open[i][0].split(".")[0]
            if name in closed:
                self._leave(i)
                break
            if name in until:
                break
        if tag in _VOID:
            return
        parent, words, hidden = self._open[-1], "", False
        if rest:
            said = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(rest)}
            words = " ".join(said.get(k, "") for k in ("class", "id", "role"))
            hidden = ("hidden" in said or said.get("aria-hidden") == "true"
                      or "display:none" in said.get("style", "").replace(" ", ""))
        inside = parent[3] or tag in ("article", "main")
        beside = (parent[2] or hidden or tag in _NOT_TEXT or tag == "header" and not inside
                  or tag not in ("html", "body", "article", "main")
                  and not _BESIDE.isdisjoint(re.split(r"[^a-z]+", words)))
        node = [f"{tag}.{words.split()[0]}" if words.split() else tag, [], beside, inside]
        parent[1].append(node)
        self._open.append(node)
        self._n_open[tag] += 1


def outline(page: Page) -> tuple[str, list[int]]:
    """The page's tree as text, alike neighbours as one, and the number of the node there
    of each block of text."""
    nodes, shapes, known = [page.tree], {}, {}
    for node in nodes:
        nodes.extend(node[1])
    # Children come after their parents, so backwards each node's children have their shapes.
    for node in reversed(nodes):
        kids: list[int] = []
        for child in node[1]:
            own = shapes[id(child)]
            if not kids or kids[-1] != own:
                kids.append(own)
        shapes[id(node)] = known.setdefault((node[0], *kids), len(known))

    number, text, count = {}, [], 0
    todo: list = [[page.tree]]
    while todo:
        alike = todo.pop()
        if isinstance(alike, str):
            text.append(alike)
            continue
        for n in alike:
            number[id(n)] = count
        count += 1
        runs: list[list] = []
        # Alike nodes have the same runs of children, one after the other.
        for n in alike:
            k, last = -1, None
            for child in n[1]:
                if shapes[id(child)] != last:
                    k, last = k + 1, shapes[id(child)]
                    if k == len(runs):
                        runs.append([])
                runs[k].append(child)
        text.append(f"{alike[0][0]}(")
        todo.append(")")
        for i, run in enumerate(reversed(runs)):
            todo += [" ", run] if i else [run]
    return "".join(text), [number[id(node)] for _, node in page.texts]


@lru_cache(maxsize=4_000)
def _parsed(text: str) -> list:
    """[number, label, children] from an outline's text."""
    root: list = []
    stack, count = [root], 0
    for label, mark in re.findall(r"([^() ]*)([() ])", text):
        if mark == "(":
            node = [count, label, []]
            count += 1
            stack[-1].append(node) if len(stack) == 1 else stack[-1][2].append(node)
            stack.append(node)
        elif mark == ")":
            stack.pop()
    return root[0]


@lru_cache(maxsize=20_000)
def align(own: str, other: str) -> dict[int, int]:
    """Simple tree matching: nodes of outline ``own`` to nodes of ``other``, so that as many
    as possible match while labels are equal and parents and order are kept."""
    def match(a: list, b: list) -> Generator:
        """Asks for the matches of pairs of children, and returns that of ``a`` and ``b``."""
        row = [(0, ())] * (len(b[2]) + 1)
        for x in a[2]:
            new = [(0, ())]
            for j, y in enumerate(b[2]):
                size, pairs = (yield x, y) if x[1] == y[1] else (0, ())
                best = max(row[j + 1], new[j], key=lambda t: t[0])
                if size and row[j][0] + size > best[0]:
                    best = row[j][0] + size, (row[j][1], pairs)
                new.append(best)
            row = new
        return row[-1][0] + 1, ((a[0], b[0]), row[-1][1])

    a, b = _parsed(own), _parsed(other)
    # The open questions are a list, so trees may be of any depth.
    asked, answer = [match(a, b)] if a[1] == b[1] else [], None
    while asked:
        try:
            pair = asked[-1].send(answer)
            asked.append(match(*pair))
            answer = None
        except StopIteration as done:
            asked.pop()
            answer = done.value
    found, todo = {}, [answer[1] if answer else ()]
    while todo:
        x = todo.pop()
        if x and isinstance(x[0], int):
            found[x[0]] = x[1]
        else:
            todo.extend(x)
    return found


def _slots(page: Page) -> tuple[str, dict[int, int], int]:
    """The outline, a hash of the text at each of its nodes, and that of the longest."""
    text, nodes = outline(page)
    parts: dict[int, list[str]] = {}
    for (words, _), n in zip(page.texts, nodes):
        parts.setdefault(n, []).append(words)
    hashes = {n: crc32("\n".join(p).encode()) for n, p in parts.items()}
    longest = max(parts, key=lambda n: (sum(map(len, parts[n])), -n), default=None)
    return text, hashes, hashes.get(longest, 0)


def _outlines(rows: dict) -> dict:
    out: dict = {"host": rows["host"], "outline": [], "slots": [], "longest": []}
    for markup in rows["html"]:
        text, slots, longest = _slots(Page(markup))
        out["outline"].append(text)
        out["slots"].append(list(slots.items()))
        out["longest"].append(longest)
    return out


def _votes(rows: dict) -> dict:
    """The reference page's texts: whether a different page has the same at that place."""
    out: dict = {"host": [], "slot": [], "text": [], "same": []}
    for host, own, slots, longest, ref in zip(*(rows[k] for k in ("host", "outline", "slots", "longest", "ref"))):
        if longest == ref["longest"]:
            continue  # a copy would make the article look like template
        there, theirs = align(own, ref["outline"]), dict(ref["slots"])
        mine = {there[n]: h for n, h in slots if n in there}
        for slot in mine.keys() & theirs.keys():
            for k, v in zip(out, (host, slot, theirs[slot], int(mine[slot] == theirs[slot]))):
                out[k].append(v)
    return out


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, outline, template) from ``pages`` (host, html): each host's reference page and
    the nodes there, with a hash of their text, that are the same on nearly all its pages."""
    seen = staged(map_rows(pages, "host string, outline string, slots map<int, long>, longest long", _outlines),
                  "outlines")
    # Tables of a row per host are stored, so that joins on a host with very many pages are
    # free to split them.
    ref = staged(seen.groupBy("host").agg(F.min_by(F.struct("outline", "slots", "longest"), F.struct(
        F.xxhash64("outline", "longest"), "longest")).alias("ref")), "reference-pages")
    voted = map_rows(seen.join(ref, "host"), "host string, slot int, text long, same long", _votes)
    constant = (voted.groupBy("host", "slot", "text").agg(F.count("*").alias("n"), F.sum("same").alias("same"))
                .where((F.col("n") >= LEAST_PAGES) & (F.col("same") >= SHARE * F.col("n")))
                .groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("slot", "text"))).alias("template")))
    return staged(ref.join(constant, "host").select("host", "ref.outline", "template"), "templates")


def main_text(page: Page, reference: str | None = None, template: dict[int, int] | None = None) -> str:
    """The blocks that are content, one in a line. With an article or main element only
    those inside count; without one, all that vary and aren't beside the content."""
    constant: set[int] = set()
    nodes: list[int] = [0] * len(page.texts)
    if template:
        own, slots, _ = _slots(page)
        nodes = outline(page)[1]
        there = align(own, reference)
        constant = {n for n, h in slots.items() if template.get(there.get(n, -1)) == h}
    content = [(text, node[3]) for (text, node), n in zip(page.texts, nodes) if not node[2] and n not in constant]
    inside = [text for text, within in content if within]
    return "\n".join(inside or [text for text, _ in content])


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, empty if there is none.

    White space in a block becomes one space. Null pages count as empty; pages without a
    host are extracted by their elements alone; repeated pages get the same text; a column
    named text is replaced."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    templates = host_templates(pages.select(host.alias("host"), F.col(html_col).alias("html")).where("host != ''"))
    joined = pages.drop("text").select("*", host.alias("_host"), F.col(html_col).alias("_html")).drop(html_col).join(
        templates.select(F.col("host").alias("_h"), F.col("outline").alias("_outline"),
                         F.col("template").alias("_template")), F.col("_host") == F.col("_h"), "left")

    def extract(rows: dict) -> dict:
        return {"_text": [main_text(Page(m), o, dict(t) if t else None)
                          for m, o, t in zip(rows["_html"], rows["_outline"], rows["_template"])]}

    made = map_rows(joined, "_text string", extract, keep=True)
    return made.select(*[F.col("_html").alias(c) if c == html_col else F.col(c) for c in pages.columns if c != "text"],
                       F.col("_text").alias("text"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its number of code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
