"""Main text of web pages by a tree-structured graphical model.

Each block element and each run of text of a page is a node that either belongs
to the article or not.  Nodes emit observable traits (tag, telling names, length,
share of link text), and a child tends to agree with its parent.  Both tables of
probabilities are counted on pages whose markup says where the article is.
Messages passed from the leaves up and from the root down give every run of text the
probability that it is article text, on pages without such markup too.  Comments,
adverts and the like read as articles do, so what lies in an element named for them
is left out whatever it holds, unless that element holds the article itself.
"""

from __future__ import annotations

import re
from collections import Counter
from heapq import heapify, heappop, heappush
from html.parser import HTMLParser
from math import exp, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.common import map_batches

# Elements that start a new block of text, those without an end tag, and those whose text is never shown.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header html legend li main menu nav ol option p pre section select summary table "
    "tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset(
    "annotation annotation-xml canvas head iframe noscript object script style svg template textarea title".split())
# What may stand in the head of a page; anything else ends it, as its end tag can be left out.
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
# Elements that an element of the same group ends, up to the given ancestors.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("tr", "td", "th"),
            "td": ("td", "th"), "th": ("td", "th")}
HOLDERS = frozenset("ul ol menu dl select table".split())
# Tags and parts of class, id and role names that tell what an element holds.
ASIDE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "copyright disqus footer login menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "promotion recommended related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
# Page builders put article text in widgets as well, so this name is only one trait among others.
LOOSE_NAMES = frozenset(["widget"])
HEAD_NAMES = frozenset("header masthead".split())
ARTICLE_TAGS = frozenset("article main".split())

UNFINISHED = re.compile("<[a-zA-Z/!?]")

#: Counts assumed before any page is seen: traits by state, and (parent, child) states by what the link lies in.
PRIOR = {("names", "aside", 0): 50.0, ("names", "aside", 1): 0.1, ("names", "article", 0): 0.1, ("names", "article", 1): 20.0,
         ("names", "none", 0): 10.0, ("names", "none", 1): 10.0, ("words", "many", 0): 1.0, ("words", "many", 1): 5.0,
         ("words", "few", 0): 5.0, ("words", "few", 1): 2.0, ("links", "most", 0): 5.0, ("links", "most", 1): 0.5,
         ("links", "little", 0): 5.0, ("links", "little", 1): 10.0,
         ("in text", 0, 0): 10.0, ("in text", 0, 1): 0.1, ("in text", 1, 0): 0.1, ("in text", 1, 1): 10.0,
         ("in aside", 0, 0): 50.0, ("in aside", 0, 1): 0.1, ("in aside", 1, 0): 1.0, ("in aside", 1, 1): 1.0,
         ("in none", 0, 0): 10.0, ("in none", 0, 1): 1.0, ("in none", 1, 0): 1.0, ("in none", 1, 1): 30.0,
         ("in article", 0, 0): 1.0, ("in article", 0, 1): 1.0, ("in article", 1, 0): 1.0, ("in article", 1, 1): 30.0}
#: No tag, length or link share is taken for rarer than this, so that telling names and neighbours can outweigh it.
LEAST = 0.03


def closed_markup(html: str) -> str:
    """A page in which every comment, declaration and tag ends, so that the parser passes over it once.

    A comment or marked section without its own end goes up to the next ``>``; a tag without one is left out with all after it.
    """
    last = html.rfind("-->") + 1
    html = (html[:last] + html[last:].replace("<!--", "<! ")).replace("<![", "<! ")
    tail = html.rfind(">") + 1
    cut = UNFINISHED.search(html, tail)
    return html[:cut.start()] if cut else html


class Page(HTMLParser):
    """Nodes of a page in document order: parents, traits, marks from the markup, and texts (None for elements)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.kinds, self.links_in = ["none"], [""]  # the nearest telling name around each node, and around its link
        self.parents, self.traits, self.marks, self.texts = [-1], [(("tag", "root"),)], [0], [None]
        self.named, self.heads = [False], [False]  # elements named as aside, and those that tell where the article is
        self.marked = False  # whether the markup says where the article is
        self.open: list[tuple[str, int]] = [("", 0)]  # open elements, each with the node that holds its text
        self.depth: Counter = Counter()  # open elements by tag
        self.unseen = self.links = 0
        self.buffer: list[str] = []
        self.linked = 0
        self.feed(closed_markup(html))
        self.close()
        self.end_block()
        self.apart = asides(self)  # nodes that are no article text whatever they hold
        self.marks = [0 if apart else mark for apart, mark in zip(self.apart, self.marks)]

    def add(self, traits: tuple, mark: int, text: str | None, kind: str = "none", named: bool = False, head: bool = False) -> None:
        parent = self.open[-1][1]
        self.parents.append(parent)
        self.links_in.append("in text" if text else "in " + self.kinds[parent])
        self.kinds.append(kind if kind != "none" else self.kinds[parent])
        self.traits.append(traits)
        self.marks.append(mark)
        self.texts.append(text)
        self.named.append(named)
        self.heads.append(head)

    def end_block(self) -> None:
        """Make a node of the text gathered since the last block boundary."""
        if self.buffer:
            text = " ".join("".join(self.buffer).split())
            if text:
                words = text.count(" ") + 1
                self.add((("words", "few" if words < 10 else "some" if words < 30 else "many"),
                          ("links", "most" if 2 * self.linked > len(text) else "little"),
                          ("stop", text[-1] in ".!?:\"'”»…")), self.marks[self.open[-1][1]], text)
        self.buffer, self.linked = [], 0

    def pop(self, size: int) -> None:
        for tag, _ in self.open[size:]:
            self.depth[tag] -= 1
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
        del self.open[size:]

    def end_head(self) -> None:
        if self.open[-1][0] == "head":
            self.pop(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD_TAGS:
            self.end_head()
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            self.buffer.append(" ")
            return
        # A page fragment that annotates a formula does not break up the text around it.
        if tag not in BLOCKS or self.depth["annotation-xml"]:
            self.unseen += tag in UNSEEN
            self.links += tag == "a"
            self.open.append((tag, self.open[-1][1]))
            self.depth[tag] += 1
            return
        self.end_block()
        ended = SIBLINGS.get(tag, ("p",))
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in ended:
                self.pop(k)
                break
            if self.open[k][0] in (HOLDERS if tag in SIBLINGS else BLOCKS):
                break
        above = self.marks[self.open[-1][1]]
        names = set()
        if tag not in ("html", "body"):
            for name, value in attrs:
                if name in ("class", "id", "role", "itemprop") and value:
                    names.update(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower()))
        if tag in ASIDE_TAGS or names & ASIDE_NAMES or not above and (tag == "header" or names & HEAD_NAMES):
            kind, mark = "aside", 0
        elif tag in ARTICLE_TAGS or {"article", "body"} <= names:
            kind, mark = "article", 1
            self.marked = True
        else:
            kind, mark = "none", above
        self.add((("tag", tag), ("names", kind)), mark, None, kind, tag in ASIDE_TAGS or bool(names & ASIDE_NAMES - LOOSE_NAMES),
                 tag == "h1" or tag in ARTICLE_TAGS or kind == "article")
        self.open.append((tag, len(self.parents) - 1))
        self.depth[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.depth[tag]:
            return
        block = tag in BLOCKS
        for k in range(len(self.open) - 1, 0, -1):
            has_node = self.open[k][1] != self.open[k - 1][1]
            if self.open[k][0] == tag:
                if has_node:
                    self.end_block()
                self.pop(k)
                return
            if not block and has_node:
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.unseen:
            self.buffer.append(data)
            if self.links:
                self.linked += len(data)


def asides(page: Page) -> list[bool]:
    """Whether each node lies in an element named as aside that does not hold the article.

    A form or a layout named for its sidebar may lie around the whole article. Such
    an element has more text than lies outside all asides, and either no paragraph
    lies there, or the element has the main heading or article and none lies there.
    """
    n = len(page.parents)
    around = [0] * n  # the nearest element named as aside, the node itself included
    prose, words, heads, articles = [0] * n, [0] * n, [False] * n, [False] * n
    inner: dict[int, list[int]] = {0: []}
    for k in range(1, n):
        around[k] = above = around[page.parents[k]]
        if page.named[k]:
            inner[above].append(k)
            inner[k], around[k] = [], k
        here, text = around[k], page.texts[k]
        if text and ("links", "little") in page.traits[k]:
            count = text.count(" ") + 1
            words[here] += count
            prose[here] += count if count >= 10 else 0
        heads[here] |= page.heads[k]
        articles[here] |= page.heads[k] and page.traits[k][0] != ("tag", "h1")
    for k in reversed(inner):
        for below in inner[k]:
            words[k] += words[below]
            heads[k] |= heads[below]
    holders, outside, found = {0}, prose[0], articles[0]
    waiting = [(not heads[k], -words[k], k) for k in inner[0]]
    heapify(waiting)
    while waiting:
        k = heappop(waiting)[2]
        if words[k] > outside and (not outside or heads[k] and not found):
            holders.add(k)
            outside += prose[k]
            found |= articles[k]
            for below in inner[k]:
                heappush(waiting, (not heads[below], -words[below], below))
    return [k not in holders for k in around]


def node_counts(page: Page) -> Counter:
    """How often traits go with article nodes and others, and how parents and children agree."""
    counts: Counter = Counter()
    for parent, link, traits, mark in zip(page.parents, page.links_in, page.traits, page.marks):
        counts.update((name, value, mark) for name, value in traits)
        if link:
            counts[link, page.marks[parent], mark] += 1
    return counts


def train(pages: DataFrame, most_pages: int = 4000) -> dict:
    """Log-probabilities of traits and of child states, by state.

    Uses at most ``most_pages`` of the pages with article markup, those with the
    lowest hash of their id. Without any the assumed counts stand alone.
    """
    def find(batch):
        return [[i for i, html in zip(batch["page_id"].to_pylist(), batch["html"].to_pylist()) if Page(html or "").marked]]

    pages = pages.select(F.col("page_id").cast("long"), "html")
    marked = map_batches(pages, find, "page_id long")
    chosen = marked.orderBy(F.xxhash64("page_id"), "page_id").limit(most_pages).distinct()

    def make(batch):
        total: Counter = Counter()
        for html in batch["html"].to_pylist():
            page = Page(html or "")
            if page.marked:
                total += node_counts(page)
        return [k[0] for k in total], [str(k[1]) for k in total], [k[2] for k in total], list(total.values())

    counted = map_batches(pages.join(F.broadcast(chosen), "page_id").select("html"), make,
                          "name string, value string, state int, n long")
    rows = counted.groupBy("name", "value", "state").agg(F.sum("n").alias("n")).collect()
    counts = Counter({(name, str(value), state): n for (name, value, state), n in PRIOR.items()})
    for row in rows:
        counts[row.name, row.value, row.state] += row.n
    model = {}
    for name, value, _ in list(counts):
        for state in (0, 1):
            key = (name, value, state)
            # Traits are spread over the values of a name in one state, children over the states below one parent.
            same = [n for k, n in counts.items() if k[0] == name and (k[1] == value if name[:3] == "in " else k[2] == state)]
            least = LEAST if name in ("tag", "words", "links", "stop") else LEAST ** 3
            model[key] = log(max(least, (counts[key] + 0.5) / (sum(same) + 0.5 * (len(same) + 1))))
    return model


def article_probabilities(page: Page, model: dict) -> list[float]:
    """Probability of each node to belong to the article, by sum-product message passing."""
    n = len(page.parents)
    tables = {link: [[exp(model[link, str(a), b]) for b in (0, 1)] for a in (0, 1)] for link in set(page.links_in[1:])}
    odds = [0.0] * n  # log-odds of article given the node's own traits and everything below it
    for k, traits in enumerate(page.traits):
        for name, value in traits:
            odds[k] += model.get((name, str(value), 1), 0.0) - model.get((name, str(value), 0), 0.0)
    up = [0.0] * n
    for k in range(n - 1, 0, -1):  # children stand after their parents
        if page.apart[k]:
            continue
        e, (outside, inside) = exp(max(-50.0, min(50.0, odds[k]))), tables[page.links_in[k]]
        up[k] = log((inside[0] + inside[1] * e) / (outside[0] + outside[1] * e))
        odds[page.parents[k]] += up[k]
    for k in range(1, n):  # the parent's belief without this child's message, passed down
        e, (outside, inside) = exp(max(-50.0, min(50.0, odds[page.parents[k]] - up[k]))), tables[page.links_in[k]]
        odds[k] += log((outside[1] + inside[1] * e) / (outside[0] + inside[0] * e))
    return [0.0 if apart else 1 / (1 + exp(-max(-50.0, min(50.0, x)))) for x, apart in zip(odds, page.apart)]


def main_text(html: str | None, model: dict) -> str:
    """Article blocks of a page, joined by two line feeds; empty for null or if there is none."""
    page = Page(html or "")
    chances = article_probabilities(page, model)
    return "\n\n".join(text for text, chance in zip(page.texts, chances) if text and chance > 0.5)


def extract(pages: DataFrame, model: dict) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of each whole page. One row per input row."""
    def make(batch):
        return batch["page_id"], batch["url"], [main_text(html, model) for html in batch["html"].to_pylist()]

    return map_batches(pages.select(F.col("page_id").cast("long"), "url", "html"), make,
                       "page_id long, url string, text string")
