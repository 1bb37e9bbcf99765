"""Main text of web pages, found with a graphical model over the page's element tree.

Every block element is a node that is main text or not.  Its class words, what
it lies in, the length of its text and its share of linked text speak for one
or the other, and how far it agrees with its parent depends on its tag.  Messages passed up and then down the tree give each node's
exact probability.  All potentials are counted on labelled pages.

Defined results for odd input: a NULL or empty page has an empty text; pages
cut off anywhere, unclosed and misplaced tags are read as far as they go;
repeated rows and NULL ids are returned as they came; extra columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from runlens.llm.labelled_pages import PAGES

INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
          "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"script", "style", "template", "noscript", "textarea", "select", "button", "iframe", "object", "svg", "title"}
FOREIGN = {"svg", "math"}  # in these, a slash at the end of a start tag closes the element
# An open element of the first kind ends where one of the second kind begins.
ENDS = {"p": {"p", "div", "ul", "ol", "dl", "table", "section", "article", "aside", "nav", "header", "footer", "form", "main",
              "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figure", "hr"},
        "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}

# Characters outside links from which a block's own text counts as long, and as very long.
LONG = (60, 160)
TELLING = {"article", "main", "aside", "nav", "header", "footer", "form"}


class Tree(HTMLParser):
    """Block elements in page order, and the text blocks between their borders."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.labels = [-1], [""], [False]
        self.words: list[set[str]] = [set()]
        self.around: list[set[str]] = [set()]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.blocks: list[tuple[int, str]] = []
        self.chars, self.linked = [0], [0]
        self.parts: list[str] = []
        self.hidden, self.links, self.foreign = 0, 0, 0
        self.feed(page)
        self.close()
        self.flush()

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            self.parts = []
            if text:
                self.blocks.append((self.open[-1][1], text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNSEEN:
            self.hidden += 1
        self.foreign += tag in FOREIGN
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.links = 1
        if tag in INLINE or tag == "br":
            return
        self.flush()
        while self.open[-1][0] in ENDS and tag in ENDS[self.open[-1][0]]:
            self.open.pop()
        if tag in VOID:
            return
        found = dict(attrs)
        words = re.findall("[a-z]+", f"{found.get('class') or ''} {found.get('id') or ''} {found.get('role') or ''}".lower())
        parent = self.open[-1][1]
        self.parents.append(parent)
        self.tags.append(tag)
        self.words.append(set(words))
        self.around.append(self.around[parent] | {f"in {w}" for w in self.words[parent]} | {f"in <{self.tags[parent]}>"})
        self.labels.append("data-main" in found or (self.labels[parent] and "data-rest" not in found))
        self.chars.append(0)
        self.linked.append(0)
        self.open.append((tag, len(self.parents) - 1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self.foreign:  # elsewhere the slash means nothing
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in UNSEEN and self.hidden:
            self.hidden -= 1
        if tag in FOREIGN and self.foreign:
            self.foreign -= 1
        if tag == "a":
            self.links = 0
        if tag in INLINE:
            return
        self.flush()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            size = len(data.strip())
            self.chars[self.open[-1][1]] += size
            self.linked[self.open[-1][1]] += size * self.links

    def evidence(self, known: Container[str] | None = None) -> list[set[str]]:
        """Features of each node, with marks for much text of its own and for text that is mostly linked.

        The length of a text counts where no name and no telling element says what it is: comments and notices are
        as long as main text.  Names that aren't among the ``known`` ones say nothing; without these, all do.
        """
        named = [False]
        for parent, tag, words in zip(self.parents[1:], self.tags[1:], self.words[1:]):
            named.append(named[parent] or tag in TELLING or any(known is None or w in known for w in words))
        long = [{f"text of {n}" for n in LONG if size - links >= n and not name}
                for name, size, links in zip(named, self.chars, self.linked)]
        chars, linked = self.chars[:], self.linked[:]
        for i in range(len(chars) - 1, 0, -1):
            chars[self.parents[i]] += chars[i]
            linked[self.parents[i]] += linked[i]
        return [w | a | t | ({"links"} if 2 * k > n else set())
                for w, a, t, n, k in zip(self.words, self.around, long, chars, linked)]


class Model:
    """Potentials of nodes and of parent-child pairs."""

    def __init__(self, pages: Iterable[str]):
        nodes, pairs, features = Counter(), Counter(), (Counter(), Counter())
        for page in pages:
            tree = Tree(page)
            for parent, tag, label, found in zip(tree.parents, tree.tags, tree.labels, tree.evidence()):
                nodes[label] += 1
                features[label].update(found)
                if parent >= 0:
                    pairs[tree.labels[parent], label] += 1
                    pairs[tree.labels[parent], label, tag] += 1

        def agree(tag: str | None) -> list[list[float]]:
            """Chances of a child's label given its parent's; those of a tag lean on those of all tags."""
            if tag is None:
                return [[(pairs[p, c] + 0.5) / (pairs[p, False] + pairs[p, True] + 1) for c in (False, True)]
                        for p in (False, True)]
            return [[(pairs[p, c, tag] + self.pair[p][c]) / (pairs[p, False, tag] + pairs[p, True, tag] + 1)
                     for c in (False, True)] for p in (False, True)]

        self.pair = agree(None)
        self.pairs = {key[2]: agree(key[2]) for key in pairs if len(key) == 3}
        # How much more likely a feature is on main text; one never seen says nothing.
        self.odds = {f: (features[1][f] + 0.05) / (nodes[True] + 0.1) * (nodes[False] + 0.1) / (features[0][f] + 0.05)
                     for f in features[0] | features[1]}

    def marginals(self, tree: Tree) -> list[float]:
        """Each node's probability of being main text, by one pass up the tree and one down."""
        own = [[1.0, math.prod(self.odds.get(f, 1.0) for f in found)] for found in tree.evidence(self.odds)]
        pairs, n = [self.pairs.get(tag, self.pair) for tag in tree.tags], len(own)
        up = [[1.0, 1.0] for _ in own]
        for i in range(n - 1, 0, -1):  # children come after their parents
            (a, b), pair = own[i], pairs[i]
            up[i] = message = [pair[0][0] * a + pair[0][1] * b, pair[1][0] * a + pair[1][1] * b]
            total = message[0] + message[1]
            parent = own[tree.parents[i]]
            parent[0] *= message[0] / total
            parent[1] *= message[1] / total
            scale = parent[0] + parent[1]
            parent[0], parent[1] = parent[0] / scale, parent[1] / scale
        belief = own
        belief[0] = [1.0, 0.0]  # the page as a whole is not main text
        for i in range(1, n):
            above, pair = belief[tree.parents[i]], pairs[i]
            rest = [above[0] / up[i][0], above[1] / up[i][1]]  # the parent without this child's message
            a = own[i][0] * (rest[0] * pair[0][0] + rest[1] * pair[1][0])
            b = own[i][1] * (rest[0] * pair[0][1] + rest[1] * pair[1][1])
            belief[i] = [a / (a + b), b / (a + b)]
        return [b[1] for b in belief]

    def main_text(self, page: str | None) -> str:
        tree = Tree(page or "")
        chance = self.marginals(tree)
        return " ".join(text for node, text in tree.blocks if chance[node] >= 0.5)


def extract(pages: DataFrame, labelled: Iterable[str] = PAGES) -> DataFrame:
    """(page_id, url, text) of each page; ``labelled`` pages train the model."""
    model = Model(labelled)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            texts = [model.main_text(page.as_py()) for page in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(batches, f"page_id {kind}, url string, text string")
