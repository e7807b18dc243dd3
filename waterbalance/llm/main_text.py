"""Main text of web pages by composite text density.

A page becomes a tree of its block elements.  Every block has a density: its
characters outside links per tag, lowered by its share of link text.  The
article is the subtree whose blocks' densities sum to the most; the selection
then widens to the enclosing blocks that stay at least as dense as the whole
body, and to the subtrees beside them that are as dense as the least dense block
around the article, so an article split into sections is kept whole.

Elements that never hold article text are left out.  A block whose name marks
it as another part of the page is too, unless it holds most of the page's text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that start and end a block of text.
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure
    h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# Blocks that hold text rather than other blocks; an open paragraph ends where a block starts.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre caption figcaption summary".split())
CLOSES_PARAGRAPH = BLOCKS | frozenset("aside dialog footer form header menu nav".split())
# Elements whose end tag may be left out, and those whose start then ends them.
ROWS = frozenset("tr tbody tfoot thead".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ENDED_BY = {tag: frozenset([tag]) for tag in TEXT_BLOCKS} | dict.fromkeys(HEADINGS, HEADINGS) | {
    "p": CLOSES_PARAGRAPH, "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "td": ROWS | {"td", "th"}, "th": ROWS | {"td", "th"}, "tr": ROWS}
IN_HEAD = frozenset("base basefont link meta noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
SKIPPED = frozenset("""aside audio button canvas dialog footer form head header iframe menu nav noscript object
    script select style svg template textarea title video""".split())
SKIPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words in class and id values that mark parts other than the article.
SKIPPED_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|disqus|footer|header"
    r"|menu|modal|nav(?:bar|igation)?|newsletter|notice|popup|promo\w*|related|replies|respond|share|sharing|sidebar"
    r"|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[^a-z])")
READER_COMMENTS = re.compile(r"(?:^|[^a-z])(?:comments?|disqus|replies|respond)(?:$|[^a-z])")
WHITE_SPACE = re.compile(r"\s+")


@dataclass
class Block:
    tag: str
    parent: "Block | None" = None
    parts: list = field(default_factory=list)  # text and blocks, in page order
    characters: int = 0
    linked: int = 0
    tags: int = 0
    names: str = ""  # class and id, if they mark another part than the article
    silent: bool = False  # never holds article text

    @property
    def blocks(self) -> list["Block"]:
        return [p for p in self.parts if isinstance(p, Block)]

    def density(self) -> float:
        """Characters outside links per tag, lowered by the link share."""
        if not self.characters:
            return 0.0
        plain = self.characters - self.linked
        return plain / max(self.tags, 1) * plain / self.characters


class _TreeBuilder(HTMLParser):
    """Builds the tree of blocks, leaving out the elements that never hold
    article text.  Left-out end tags are implied as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.block = Block("html")
        self.open: list[tuple[str, Block | None]] = []  # blocks, and the elements directly inside an inline one
        self.in_body = False
        self.links = 0

    def handle_starttag(self, tag, attrs):
        if tag == "html" or tag == "body" and self.in_body:
            return
        if tag == "body":
            self.in_body = True
            self._close(0)
        else:
            self._close_ended(tag)
        names = dict(attrs)
        marks = f"{names.get('class') or ''} {names.get('id') or ''}".lower()
        silent = marked = False
        if tag not in VOID and tag != "body":
            silent = tag in SKIPPED or (names.get("role") or "").lower() in SKIPPED_ROLES or "hidden" in names
            marked = SKIPPED_NAMES.search(marks) is not None
        if tag in BLOCKS or silent or marked:
            block = Block(tag, self.block, names=marks if marked else "", silent=silent or self.block.silent)
            if not block.silent:
                self.block.parts.append(block)
            if tag != "hr":
                self.block = block
                self.open.append((tag, block))
            if tag in BLOCKS:
                self.links = 0
            return
        if tag not in VOID and self.block.tag not in CLOSES_PARAGRAPH:
            self.open.append((tag, None))
        self.block.tags += 1
        self.links += tag == "a"
        if tag in ("br", "wbr", "img"):
            self.block.parts.append(" " if tag != "wbr" else "")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in ("html", "body"):  # what follows still belongs to the body
            return
        for at in range(len(self.open) - 1, -1, -1):
            name, block = self.open[at]
            if name == tag and block is not None:
                self._close(at)
                return
            if name == tag:
                del self.open[at]
                break
            if name in CLOSES_PARAGRAPH and tag not in CLOSES_PARAGRAPH and tag != "head":
                break
        if tag == "a":
            self.links = max(self.links - 1, 0)

    def _close(self, at):
        """Close the open elements from the given place on."""
        for tag, block in reversed(self.open[at:]):
            if block is not None:
                self.block = block.parent
                self.links = 0 if tag in BLOCKS else self.links
        del self.open[at:]

    def _close_ended(self, tag):
        """Close the elements whose end the start of ``tag`` implies."""
        while True:
            at = len(self.open) - 1
            while at >= 0 and self.open[at][0] not in CLOSES_PARAGRAPH and self.open[at][0] != "head":
                at -= 1
            if at < 0:
                return
            last = self.open[at][0]
            if not (tag in ENDED_BY.get(last, ()) or last == "head" and at == len(self.open) - 1 and tag not in IN_HEAD):
                return
            self._close(at)

    def handle_data(self, data):
        if self.block.tag == "head" and data.strip():
            self._close_ended("")
        if self.block.silent:
            return
        self.block.parts.append(data)
        count = len(WHITE_SPACE.sub("", data))
        self.block.characters += count
        self.block.linked += count if self.links else 0


def _children_first(root: Block) -> list[Block]:
    order, todo = [], [root]
    while todo:
        block = todo.pop()
        order.append(block)
        todo.extend(block.blocks)
    order.reverse()
    return order


def drop_marked(root: Block) -> None:
    """Take out the blocks named as other parts of the page, whatever their size.
    One around the page's title is a wrapper and stays.  If no paragraph is left
    outside such blocks, the one with the most text wraps the article; reader
    comments never do."""
    order = _children_first(root)
    if not any(block.names for block in order):
        return
    size: dict[int, int] = {}
    kept: set[int] = set()
    for block in order:
        size[id(block)] = block.characters + sum(size[id(b)] for b in block.blocks)
        if block.tag in ("h1", "main") or any(id(b) in kept for b in block.blocks):
            kept.add(id(block))
    while True:
        marked, written, todo = [], False, [root]
        while todo:
            block = todo.pop()
            if block.names and id(block) not in kept:
                marked.append(block)
            else:
                written = written or block.tag in TEXT_BLOCKS - HEADINGS and block.characters > block.linked
                todo.extend(block.blocks)
        wrappers = [block for block in marked if size[id(block)] and not READER_COMMENTS.search(block.names)]
        if written or not wrappers:
            break
        kept.add(id(max(wrappers, key=lambda block: size[id(block)])))
    gone = {id(block) for block in marked}
    for block in order:
        block.parts = [p for p in block.parts if id(p) not in gone]


def _add_up(root: Block) -> list[Block]:
    """Total characters, link characters and tags of every subtree; returns
    the blocks, children before parents."""
    order = _children_first(root)
    for block in order:
        for child in block.blocks:
            block.characters += child.characters
            block.linked += child.linked
            block.tags += child.tags + 1
    return order


def select_article(root: Block) -> list[Block]:
    """The subtrees that hold the article, in page order."""
    order = _add_up(root)
    containers = [b for b in order if b.tag not in TEXT_BLOCKS]
    sums = {id(b): sum(c.density() for c in b.blocks) for b in containers}
    best = max(containers, key=lambda b: sums[id(b)])
    if not sums[id(best)]:
        return [root]
    body = next((b for b in order if b.tag == "body"), root)
    threshold, block = body.density(), best
    while block.parent is not None and block is not body:
        block = block.parent
        if block is not body and block is not root and block.density() >= threshold:
            best = block
    return _with_siblings(best, body)


def _with_siblings(best: Block, body: Block) -> list[Block]:
    """``best`` and the subtrees beside it and beside the blocks around it that
    are dense enough, each with the headings right before it."""
    path = [best]
    while path[-1] is not body and path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(block.density() for block in path)
    chosen = [best]
    for inner, outer in zip(path, path[1:]):
        row: list[Block] = []
        headings: list[Block] = []
        for block in outer.blocks:
            if block is inner or block.characters and block.density() >= threshold:
                row += headings + (chosen if block is inner else [block])
                headings = []
            elif block.tag in HEADINGS:
                headings.append(block)
            else:
                headings = []
        chosen = row
    return chosen


def text_lines(block: Block) -> list[str]:
    """The block's texts in page order, white space made single blanks."""
    lines, run, todo = [], [], [(block, iter(block.parts))]
    while todo:
        part = next(todo[-1][1], None)
        if isinstance(part, str):
            run.append(part)
            continue
        if part is None:
            part = todo.pop()[0]
        else:
            todo.append((part, iter(part.parts)))
        if part.tag in CLOSES_PARAGRAPH:
            lines.append(" ".join("".join(run).split()))
            run = []
    lines.append(" ".join("".join(run).split()))
    return [line for line in lines if line]


def main_text(html: str | None) -> str:
    """Text of a page's article: its blocks in page order, one per line."""
    if not html:
        return ""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    drop_marked(builder.root)
    return "\n".join(line for block in select_article(builder.root) for line in text_lines(block))


@F.arrow_udf(T.StringType())
def extract_main_text(html: pa.Array) -> pa.Array:
    """Article text of each page: without menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles, markup and reader comments.
    Null, empty and textless pages give an empty text."""
    return pa.array([main_text(page.as_py()) for page in html], pa.string())
