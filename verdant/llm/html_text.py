"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node with a hidden state, content or not.
What an element looks like (its tag, the words of its class, id and role, its
link density and text length) gives its own odds, and a potential ties it to
its parent. Messages pass from the leaves to the root and back, which yields
each node's marginal probability of being content.

The model is counted from labelled pages. Pages label themselves where they
mark their article up; in half of them the marking tag is then hidden, so the
model also works on pages without one. Prior counts stand for names whose
meaning is common knowledge, and matter where the labelled pages lack them.

Defined results: a null or empty page, and one without content, gives an empty
text; broken markup (unclosed tags, comments and scripts) is read as far as it
goes; an unclosed element such as ``object`` or ``svg`` hides nothing; an empty table gives no rows.
"""

from __future__ import annotations

import html
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.sources.tables import read_table

LABELLED_PAGES = 5_000  # pages that the model is counted from, at most

# Elements without an end tag, and those whose content isn't text of the page.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = "script style title textarea"  # plain text up to the end tag, or the end of the page
HIDDEN = set("template noscript svg iframe object math canvas audio video".split())
# Elements that start a block; all others are part of the block around them.
BLOCKS = set("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html label legend li main menu nav ol optgroup option
    p pre search section select summary table tbody td tfoot th thead tr ul""".split())
# A start tag of the first kind closes an open element of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = set("ul ol dl table select body".split())
# Elements that end an open paragraph.
ENDS_P = BLOCKS - set("button label option select optgroup legend".split())

MARKED = {"article", "main"}
# Words of tags, classes, ids and roles that name an article, and those that name what isn't part of it.
CONTENT_NAMES = "article main articlebody story entry post"
OTHER_NAMES = """nav menu navigation navbar breadcrumb breadcrumbs pagination footer aside sidebar widget form button
    select search login signup subscribe newsletter ad ads advert adverts advertisement advertising sponsored sponsor
    promo promotion banner cookie cookies consent notice notices alert popup modal overlay comment comments reply
    replies disqus discussion share sharing social related recommended masthead toolbar copyright complementary"""
PRIOR = 1_000.0  # nodes' worth of evidence behind a name
SMOOTH = 20.0  # nodes of either kind added to each look, so that rare ones say little
# Of a hundred children of other nodes, and of content, how many are content before any page is seen.
CHILDREN = (2.0, 80.0)

# No "<" outside quotes, so that the search for a missing ">" ends at the next tag.
ATTRS = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + RAW.replace(" ", "|") + r")\b" + ATTRS + r">.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^<>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/<>]*)(?P<attrs>" + ATTRS + ")>", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    """A block element. ``parts`` holds (block number, raw text) in page order."""

    __slots__ = ("tag", "names", "parent", "parts", "linked")

    def __init__(self, tag: str, names: list[str], parent: int):
        self.tag, self.names, self.parent = tag, names, parent
        self.parts: list[tuple[int, str]] = []
        self.linked = 0


def hidden_parts(tokens: list[re.Match]) -> dict[int, int]:
    """The start tags of closed hidden elements, each with its end tag, as places in ``tokens``."""
    opened: dict[str, list[int]] = {tag: [] for tag in HIDDEN}
    ends = {}
    for k, m in enumerate(tokens):
        tag = (m["tag"] or "").lower()
        if tag in HIDDEN:
            if not m["end"]:
                if tag not in ("svg", "math") or not m["attrs"].endswith("/"):  # only these can close themselves
                    opened[tag].append(k)
            elif opened[tag]:
                ends[opened[tag].pop()] = k
    return ends


def parse(page: str) -> list[Node]:
    """The block elements of a page; a parent comes before its children."""
    nodes = [Node("root", [], -1)]
    open_nodes, links, block, at = [0], 0, 0, 0
    opened = Counter()  # open elements by tag, so that end tags of others cost no search

    def text(raw: str) -> None:
        if raw:
            node = nodes[open_nodes[-1]]
            node.parts.append((block, raw))
            node.linked += len(raw) if links else 0

    def close(tags: set[str], within: set[str] = frozenset()) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for k in range(len(open_nodes) - 1, 0, -1):
            tag = nodes[open_nodes[k]].tag
            if tag in tags:
                opened.subtract(nodes[x].tag for x in open_nodes[k:])
                del open_nodes[k:]
                return
            if tag in within:
                return

    tokens = list(TOKEN.finditer(page))
    ends, until = hidden_parts(tokens), -1
    for k, m in enumerate(tokens):
        if k > until:
            text(page[at:m.start()])
            until = ends.get(k, until)
        at = m.end()
        if k <= until:
            continue
        tag = (m["tag"] or "").lower()
        if tag == "a":
            links = 0 if m["end"] else 1
        if tag == "br":
            text(" ")
        if tag not in BLOCKS or tag in VOID:
            continue
        block += 1
        links = 0
        if m["end"]:
            close({tag})
            continue
        if tag in ENDS_P:
            close({"p"}, ENDS_P - {"p"} - set("h1 h2 h3 h4 h5 h6".split()))
        if tag in CLOSES:
            close(CLOSES[tag], SCOPES)
        attrs = m["attrs"]
        names = [w.lower() for x in NAMED.findall(attrs) for w in WORD.findall("".join(x))] if "=" in attrs else []
        nodes.append(Node(tag, names, open_nodes[-1]))
        open_nodes.append(len(nodes) - 1)
        opened[tag] += 1
    text(page[at:])
    return nodes


def looks(node: Node, hide: bool = False) -> list[str]:
    """What a node shows of itself. With ``hide`` a marking tag looks like any other."""
    length = sum(len(raw) for _, raw in node.parts)
    tag = "div" if hide and node.tag in MARKED else node.tag
    out = [tag, *dict.fromkeys(x for x in node.names if not (hide and x in MARKED))]
    if length > 1:
        out.append(f"links:{4 * node.linked // length}")
        out.append(f"length:{min(length.bit_length(), 10) // 2}")
    return out


def labels(nodes: list[Node]) -> list[bool] | None:
    """Which nodes are content by the page's own markup; None if it marks no article."""
    other, out = set(OTHER_NAMES.split()), []
    for node in nodes:
        own = {node.tag, *node.names}
        inside = node.parent >= 0 and out[node.parent]
        out.append((inside or node.tag in MARKED) and not own & other)
    return out if any(out) else None


def count(page: str, hide: bool) -> Counter:
    """A page's evidence: (kind, name, content) -> times."""
    nodes, seen = parse(page), Counter()
    truth = labels(nodes)
    for node, content in zip(nodes[1:], truth[1:] if truth else [], strict=False):
        seen["state", "", content] += 1
        seen["edge", str(int(truth[node.parent])), content] += 1
        for name in looks(node, hide):
            seen["look", name, content] += 1
    return seen


class Model:
    """Odds of being content by look, and the potentials between parent and child."""

    def __init__(self, evidence: dict[tuple[str, str, bool], int]):
        get = lambda *key: evidence.get(key, 0)
        total = {c: get("state", "", c) + SMOOTH for c in (True, False)}
        counts = {name: [get("look", name, True) + SMOOTH, get("look", name, False) + SMOOTH]
                  for kind, name, _ in evidence if kind == "look"}
        for known, side in ((CONTENT_NAMES, 0), (OTHER_NAMES, 1)):
            for name in known.split():
                counts.setdefault(name, [SMOOTH, SMOOTH])[side] += PRIOR
        # Shares of content and other nodes with this look, held within bounds so that no single look decides.
        self.odds = {n: min(300.0, max(1 / 300, (a / total[True]) / (b / total[False]))) for n, (a, b) in counts.items()}
        self.keep = []
        for parent, share in zip("01", CHILDREN, strict=True):
            a, b = get("edge", parent, True) + share, get("edge", parent, False) + 100.0 - share
            self.keep.append(min(0.98, max(0.02, a / (a + b))))

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability of being content, by sum-product over the tree. Messages are odds."""
        low, high = self.keep
        bounded = lambda x: min(1e30, max(1e-30, x))
        odds = []
        for node in nodes:
            own = 1.0
            for name in looks(node):
                own *= self.odds.get(name, 1.0)
            odds.append(bounded(own))
        odds[0] = 1e-3  # the page as a whole isn't its article
        up = [1.0] * len(nodes)
        for k in range(len(nodes) - 1, 0, -1):  # children come after their parent
            r = odds[k]
            up[k] = (high * r + 1 - high) / (low * r + 1 - low)
            odds[nodes[k].parent] = bounded(odds[nodes[k].parent] * up[k])
        for k in range(1, len(nodes)):
            rest = odds[nodes[k].parent] / up[k]  # the parent's belief without this child's message
            odds[k] = bounded(odds[k] * (high * rest + low) / ((1 - high) * rest + 1 - low))
        return [x / (1 + x) for x in odds]

    def text(self, page: str | None) -> str:
        """The page's content blocks, joined by an empty line."""
        nodes = parse(page or "")
        blocks: dict[int, list[str]] = {}
        for node, p in zip(nodes, self.marginals(nodes), strict=True):
            if p >= 0.5:
                for block, raw in node.parts:
                    blocks.setdefault(block, []).append(raw)
        texts = (" ".join(html.unescape("".join(blocks[k])).split()) for k in sorted(blocks))
        return "\n\n".join(x for x in texts if x)


def train(pages: DataFrame, html_col: str = "html", limit: int = LABELLED_PAGES) -> Model:
    """Count a model from at most ``limit`` pages, chosen by the hash of their content."""

    def counts(batches):
        import pyarrow as pa

        seen: Counter = Counter()
        for batch in batches:
            for k, page in enumerate(batch.column(0).to_pylist()):
                seen += count(page, bool(k % 2))
        rows = [(*key, n) for key, n in seen.items()]
        kind, name, content, n = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.record_batch([pa.array(kind, pa.string()), pa.array(name, pa.string()), pa.array(content, pa.bool_()),
                               pa.array(n, pa.int64())], names=["kind", "name", "content", "n"])

    # The share of pages taken follows from their number, so the sample stays near its limit at every size.
    total = max(1, pages.count())
    share = int(min(1.0, limit / total) * 1_000_000)
    chosen = pages.select(F.col(html_col).alias("html")).filter("html IS NOT NULL")
    chosen = chosen.filter(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share)
    found = chosen.mapInArrow(counts, "kind string, name string, content boolean, n long")
    found = found.groupBy("kind", "name", "content").agg(F.sum("n").alias("n"))
    return Model({(r[0], r[1], r[2]): r[3] for r in found.collect()})


def main_text(pages: DataFrame, model: Model, html_col: str = "html") -> DataFrame:
    """``pages`` (without ``html_col``) with the columns ``text`` and ``n_chars``."""
    extract = F.udf(model.text, "string", useArrow=True)
    rest = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return pages.select(*rest, extract(html_col).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of all ``pages``."""
    pages = read_table(spark, base, "pages").select("page_id", "url", "html")
    return main_text(pages, train(pages))
