"""Main text of web pages by wrapper induction.

Pages of one host come from the same template. Their trees are aligned by simple
tree matching: two nodes match if they have the same name, and their children are
paired in order so that the most nodes match. What pages have in common, node and
text, is the template; nodes whose text varies are slots. Templates of parts of a
host are aligned with each other in the same way, so a host of any size is worked
on in parallel and ends as one small tree.

A page's main text is in its slots. Slots of menus, headers, footers, adverts,
notices, forms and comments vary too; they are told by the names that HTML and its
authors give to such parts. Authors also use these names for layout, so a class or
id that most of a page's varying text stands under is no sign of such a part.
"""

from __future__ import annotations

import hashlib
import html
import json
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.urls import url_host
from formsift.session import output_dir, write_table

# Elements whose content is never text, and those that end or never have any.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
# Parts of a page that are not its article, by element, role and class or id.
ASIDE = RAW | {"head", "nav", "header", "footer", "aside", "button", "select", "noscript", "template", "svg", "dialog",
               "object", "canvas", "audio", "video", "menu"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu", "menubar"}
NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
         "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "masthead", "menu", "modal", "nav",
         "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promoted", "related",
         "replies", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^<>])*+)>|([^<]+|<)", re.S)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
LOOKS = {"no", "has", "with", "without", "hide", "show"}  # "page-with-sidebar" describes the page, not the sidebar
OWN = {"article", "content", "entry", "post", "story"}  # "entry-header" holds the title
CLOSES_P = re.compile("address|article|aside|blockquote|center|details|dialog|dir|div|dl|fieldset|figcaption|figure|footer|form|h[1-6]"
                      "|header|hgroup|hr|main|menu|nav|ol|p|pre|section|table|ul")
CELLS, ROWS = {"td", "th"}, {"thead", "tbody", "tfoot"}
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", *CELLS},  # open elements that one ends
        **dict.fromkeys(CELLS, CELLS), **dict.fromkeys(ROWS, {"tr", *CELLS, *ROWS})}

FORM = "form"  # some sites wrap the whole page in one

PAGES = 8  # different pages that make a template certain
DEPTH = 150  # elements nested deeper count as part of the one around them
PARTS = 512  # of a host that are aligned apart before they meet

Tree = list  # [element name, children], or ["", text] for a block of text
Known = dict[tuple[int, int], tuple[int, list[tuple[int, int]]]]


def _aside(name: str, attributes: str) -> bool:
    """Whether an element is no part of an article by its kind or role."""
    if name in ASIDE:
        return True
    return bool(attributes) and name not in ("html", "body", "main") and any(
        key.lower() == "role" and not ROLES.isdisjoint("".join(values).lower().split()) for key, *values in ATTRIBUTE.findall(attributes))


def _label(name: str, attributes: str) -> str:
    """What makes an element a menu, advert or the like, if anything: its class or id,
    or that it is a form."""
    if name == "form":
        return FORM
    if not attributes or name in ("html", "body", "main"):
        return ""
    for key, *values in ATTRIBUTE.findall(attributes):
        for word in "".join(values).lower().split() if key.lower() != "role" else []:
            parts = re.split("[-_]+", word)
            own = parts[0] in OWN and parts[-1] == "header"
            if not own and LOOKS.isdisjoint(parts) and not NAMES.isdisjoint((parts[0], parts[-1])):
                return word
    return ""


def _length(tree: Tree, labelled: bool = True) -> int:
    """Characters of a tree's texts, with or without those in labelled elements."""
    if not tree[0]:
        return len(tree[1])
    return sum(_length(t, labelled) for t in tree[1] if labelled or " " not in t[0])


def page_tree(source: str | None) -> Tree:
    """Block elements and texts of a page outside its menus, forms and the like.

    Elements that only their class or id names so are kept, with that word after
    their own name. If the page marks its article or main part, and it holds most of
    the text, only that is kept. Inline
    elements don't split a text; white space is one space; references are decoded.
    """
    source = source or ""
    root: Tree = ["html", []]
    stack: list[tuple[str, Tree | None]] = [("html", root)]  # None: inside a part that is skipped
    marked: dict[str, list[tuple[int, Tree]]] = {"article": [], "main": []}  # with the labels around each
    text: list[str] = []

    def flush() -> None:
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if block and stack[-1][1] is not None:
                stack[-1][1][1].append(["", block])

    at = 0
    while m := TOKEN.match(source, at):
        at = m.end()
        closing, name, attributes, words = m.groups()
        if words is not None:
            if stack[-1][1] is not None:
                text.append(words)
            continue
        if name is None:
            continue
        name = name.lower()
        if name == "br":
            text.append(" ")
        elif not closing and name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif name in EMPTY or name in INLINE and not (not closing and (_aside(name, attributes) or _label(name, attributes))) and not any(n == name for n, _ in stack):
            if name == "hr":
                flush()
        elif closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                if name not in INLINE:
                    flush()
                del stack[depth:]
        else:
            if name not in INLINE:
                flush()
            if (CLOSES_P.fullmatch(name) or name in ENDS) and stack[-1][0] == "p":
                stack.pop()
            while stack[-1][0] in ENDS.get(name, ()):
                stack.pop()
            parent = stack[-1][1]
            own_header = name == "header" and any(n == "article" for n, _ in stack)
            label = _label(name, attributes)
            skipped = _aside(name, attributes) and not own_header or label and name in INLINE
            node = None if parent is None or skipped else [f"{name} {label}".rstrip(), []]
            if node is not None and len(stack) > DEPTH:
                node = parent
            elif node is not None:
                parent[1].append(node)
                part = "main" if re.search(r"role\s*=\s*[\"']?main\b", attributes) else name
                if part in marked and not any(n == part for n, _ in stack):
                    marked[part].append((sum(" " in n[0] for _, n in stack if n) + (" " in node[0]), node))
            stack.append((name, node))
    flush()
    for found in marked.values():
        least = min((labels for labels, _ in found), default=0)
        nodes = [node for labels, node in found if labels == least]
        if nodes and 2 * sum(_length(n, bool(least)) for n in nodes) > _length(root, bool(least)):
            return ["html", nodes]
    return root


def _nodes(tree: Tree) -> int:
    """Nodes of a tree, its texts counted double."""
    return 1 + sum(map(_nodes, tree[1])) if tree[0] else 2


def _anchors(x: list[str], y: list[str]) -> list[tuple[int, int]]:
    """Places of equal entries, in order in both lists: those that stand once in
    each, as many as keep their order, and equal runs next to them."""
    once = [{k: i for i, k in enumerate(side) if n[k] == 1} for side in (x, y) for n in [Counter(side)]]
    ends: list[int] = []
    chains: list[tuple] = []  # the longest rising chain of places in y, by its last one
    for k, i in once[0].items():
        j = once[1].get(k)
        if j is not None:
            at = bisect_left(ends, j)
            link = (i, j, chains[at - 1] if at else None)
            ends[at:at + 1], chains[at:at + 1] = [j], [link]
    rare, link = [], chains[-1] if chains else None
    while link:
        rare.append(link[:2])
        link = link[2]
    found, i, j = [], 0, 0
    for to_i, to_j in [*reversed(rare), (len(x), len(y))]:
        while i < to_i and j < to_j and x[i] == y[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        last_i, last_j, run = to_i, to_j, []
        while last_i > i and last_j > j and x[last_i - 1] == y[last_j - 1]:
            last_i, last_j = last_i - 1, last_j - 1
            run.append((last_i, last_j))
        found += reversed(run)
        i, j = to_i, to_j
        if to_i < len(x):
            found.append((to_i, to_j))
            i, j = i + 1, j + 1
    return found


def _leaves(trees: list[Tree]) -> Iterator[str | None]:
    for name, content in trees:
        if name:
            yield from _leaves(content)
        else:
            yield content


def _kinds(trees: list[Tree], shared: set[str | None]) -> tuple[list[Tree], list[int]]:
    """A tree of each kind, and the kind of every tree. Trees of a kind match any other
    tree alike: they differ only in texts that are not ``shared``."""
    def kind(tree: Tree) -> Tree:
        if tree[0]:
            return [tree[0], list(map(kind, tree[1]))]
        return tree if tree[1] in shared else ["", 0]

    number: dict[str, int] = {}
    places = [number.setdefault(repr(kind(t)), len(number)) for t in trees]
    first = dict(zip(reversed(places), reversed(trees)))
    return [first[k] for k in range(len(number))], places


def _best_pairs(value: Callable[[int], np.ndarray], n: int, m: int) -> tuple[int, list[tuple[int, int]]]:
    """The pairs of places in two lists, rising in both, with the highest sum of values.

    ``value`` gives a place's values with all of the other list. Only some rows of sums
    are kept, and those between are computed again, so memory stays small."""
    def before(i: int, sums: np.ndarray) -> np.ndarray:
        best = sums.copy()
        np.maximum(best[:-1], sums[1:] + value(i), out=best[:-1])
        return np.maximum.accumulate(best[::-1])[::-1]

    step = math.isqrt(n) + 1
    sums = np.zeros(m + 1, dtype=np.int64)
    kept = {n: sums}
    for i in range(n - 1, -1, -1):
        sums = before(i, sums)
        if i % step == 0:
            kept[i] = sums
    pairs, j = [], 0
    for start in range(0, n, step):
        end = min(start + step, n)
        rows = {end: kept[end]}
        for i in range(end - 1, start - 1, -1):
            rows[i] = before(i, rows[i + 1])
        i = start
        while i < end and j < m:
            gain = value(i)[j]
            if gain and rows[i][j] == rows[i + 1][j + 1] + gain:
                pairs.append((i, j))
                i, j = i + 1, j + 1
            elif rows[i][j] == rows[i + 1][j]:
                i += 1
            else:
                j += 1
    return int(kept[0][0]), pairs


def _aligned(x: list[Tree], y: list[Tree], known: Known) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two lists of unlike trees: the pairs in order with the
    most matching nodes. Lists with the same names are paired one to one."""
    if [t[0] for t in x] == [t[0] for t in y]:
        return sum(tree_match(s, t, known)[0] for s, t in zip(x, y)), [(i, i) for i in range(len(x))]
    shared = {None} | set(_leaves(x)) & set(_leaves(y))
    (x_kinds, x_places), (y_kinds, y_places) = _kinds(x, shared), _kinds(y, shared)
    matches = np.array([[tree_match(s, t, known)[0] for t in y_kinds] for s in x_kinds])[:, y_places]
    return _best_pairs(lambda i: matches[x_places[i]], len(x), len(y))


def tree_match(a: Tree, b: Tree, known: Known) -> tuple[int, list[tuple[int, int]]]:
    """How many nodes of two trees match in order, and the matched pairs of children.

    Equal subtrees are paired first, so that what is constant meets itself however
    long the lists are. Only what lies between them is aligned node by node. ``known``
    holds the results for pairs of trees that have been compared before."""
    if a[0] != b[0]:
        return 0, []
    if not a[0]:
        return (2 if a[1] is not None and a[1] == b[1] else 1), []
    if (id(a), id(b)) in known:
        return known[id(a), id(b)]
    x, y = a[1], b[1]
    equal = _anchors(list(map(repr, x)), list(map(repr, y)))
    total, pairs, i, j = 1, [], 0, 0
    for to_i, to_j in [*equal, (len(x), len(y))]:
        if i < to_i and j < to_j:
            score, between = _aligned(x[i:to_i], y[j:to_j], known)
            total += score
            pairs += [(i + p, j + q) for p, q in between]
        if to_i < len(x):
            total += _nodes(x[to_i])
            pairs.append((to_i, to_j))
        i, j = to_i + 1, to_j + 1
    known[id(a), id(b)] = total, pairs
    return total, pairs


def common_tree(a: Tree, b: Tree, known: Known | None = None) -> Tree:
    """The nodes that two trees share; a text that differs becomes a slot, None."""
    known = {} if known is None else known
    if not a[0]:
        return ["", a[1] if a[1] == b[1] else None]
    return [a[0], [common_tree(a[1][i], b[1][j], known) for i, j in tree_match(a, b, known)[1]]]


def _texts(tree: Tree, template: Tree | None, known: Known, labels: frozenset[str] = frozenset()) -> Iterator[tuple[str, frozenset[str]]]:
    """Texts of a page but for those that its template holds at their place, each
    with the labels of the elements around it."""
    if not tree[0]:
        if template is None or template[1] != tree[1]:
            yield tree[1], labels
        return
    if " " in tree[0]:
        label = tree[0].split(" ", 1)[1]
        labels = labels | {f"{FORM} {id(tree)}" if label == FORM else label}  # each form for itself
    met = dict(tree_match(tree, template, known)[1]) if template else {}
    for i, child in enumerate(tree[1]):
        yield from _texts(child, template[1][met[i]] if i in met else None, known, labels)


def article_text(tree: Tree, template: Tree | None, certain: bool = True) -> str:
    """The varying texts of a page, without those under a label that less than half
    of them stand under. A template that isn't ``certain``, since few pages made it,
    is set aside if it leaves less than half of the page: then these pages are copies."""
    found = list(_texts(tree, template, {}))
    if not certain and 2 * sum(len(text) for text, _ in found) < _length(tree):
        found = list(_texts(tree, None, {}))
    held: Counter[str] = Counter()
    for text, labels in found:
        held.update(dict.fromkeys(labels, len(text)))
    total = sum(len(text) for text, _ in found)
    return "\n\n".join(text for text, labels in found if all(2 * held[x] > total for x in labels))


def _merged(templates: Iterator[tuple[str, list[str]]]) -> tuple[str, list[str]]:
    """One template of several, and up to PAGES digests of different pages."""
    tree, seen = None, set()
    for other, pages in templates:
        other = json.loads(other)
        tree = other if tree is None else common_tree(tree, other)
        seen.update(pages)
    return json.dumps(tree, ensure_ascii=False), sorted(seen)[:PAGES]


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template, pages) from pages with host and html.

    Tasks align the pages they read; then parts of each host, and then its parts.
    """
    shape = "host string, template string, pages array<string>"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found: dict[str, tuple[Tree, set[str]]] = {}
            for host, source in zip(b["host"], b["html"]):
                tree = page_tree(source)
                digest = hashlib.md5(json.dumps(tree).encode()).hexdigest()
                known = found.get(host)
                found[host] = (common_tree(known[0], tree) if known else tree, (known[1] if known else set()) | {digest})
                if len(found[host][1]) > PAGES:
                    found[host][1].remove(max(found[host][1]))
            yield pd.DataFrame([(h, json.dumps(t, ensure_ascii=False), sorted(d)) for h, (t, d) in found.items()],
                               columns=["host", "template", "pages"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("template")
        template, seen = _merged(zip(rows["template"], rows["pages"]))
        return pd.DataFrame([(rows["host"].iloc[0], template, seen)], columns=["host", "template", "pages"])

    parts = pages.select("host", "html").mapInPandas(read, shape)
    parts = parts.withColumn("part", F.pmod(F.xxhash64("template"), F.lit(PARTS)))
    return (parts.groupBy("host", "part").applyInPandas(lambda r: merge(r), shape)
            .groupBy("host").applyInPandas(lambda r: merge(r), shape))


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page, blocks joined by an empty line.

    A text at the same place in all pages of a host is template, if there are two
    different ones at least and, below PAGES, if most of a page varies. A null page or one without an article has an
    empty text; a null url has the empty host. Repeated rows are returned each; an
    empty table gives no rows.
    """
    work = output_dir(pages.sparkSession, "pages")
    rows = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    templates = write_table(host_templates(rows).filter(F.size("pages") > 1)
                            .select(F.col("host").alias("template_host"), "template", (F.size("pages") >= PAGES).alias("certain")),
                            f"{work}/templates")
    kind = pages.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parsed: dict[str, Tree] = {}
        for b in batches:
            texts = []
            for source, template, certain in zip(b["html"], b["template"], b["certain"]):
                if template and template not in parsed:
                    if len(parsed) > 1000:
                        parsed.clear()
                    parsed[template] = json.loads(template)
                texts.append(article_text(page_tree(source), parsed.get(template), bool(certain)))
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": texts})

    return (rows.join(templates, F.col("host") == F.col("template_host"), "left")
            .select("page_id", "url", "html", "template", "certain").mapInPandas(extract, f"page_id {kind}, url string, text string"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = main_texts(spark.read.parquet(f"{tables}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
