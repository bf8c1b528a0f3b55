"""Main text of web pages by scoring the element tree.

Paragraphs earn points for length and commas and pass them to their ancestors,
less with each step; containers are discounted by their share of link text.
The outermost article or main element around the best container is kept whole,
with other articles, paragraphs beside it, and siblings that look like part of
it. On pages without one, all text outside the best container is kept too,
however short, unless a quarter of it is links. Menus, headers, footers,
sidebars, notices, adverts, forms, scripts and reader comments are known by
their tags, roles and class names and never count.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements without content, elements whose content is not markup, and elements that end a running block.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("annotation annotation-xml iframe noembed noframes noscript script style svg template textarea title xmp".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
PARAGRAPH = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
# Elements that end an open element of the same group that is not closed.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NOT_TEXT = frozenset("aside button dialog footer form head input label menu nav object select".split())
NOT_TEXT_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
NOT_TEXT_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies respond "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
# What furniture names are combined with: "cookie-bar" is one, "share-price" and "menu-of-the-day" are not.
LAYOUT_NAMES = frozenset(
    "area bar block body bottom box btn button buttons card center col column container content count footer form fixed global "
    "group header inner item items js left link links list main meta overlay page panel post posts primary right row secondary "
    "section site slot small sticky tags text thread title top unit ui wrap wrapper".split()
)
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|[^<]+|<""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def is_furniture_name(name: str, furniture: frozenset[str]) -> bool:
    """Whether a class name or id is a furniture word, alone or with others such words or layout words."""
    words = [word for word in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) if word]
    return not furniture.isdisjoint(words) and all(word in NOT_TEXT_NAMES or word in LAYOUT_NAMES or word in furniture for word in words)


def is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is page furniture, by its tag and attributes; an article may have a header of its own."""
    if tag in NOT_TEXT or (tag == "header" and not in_article):
        return True
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true") or (name == "style" and HIDDEN_STYLE.search(value)):
            return True
        if name == "role" and value.lower() in NOT_TEXT_ROLES:
            return True
        if name in ("class", "id") and tag not in ("html", "body", "main"):
            furniture = COMMENT_NAMES if tag == "article" else NOT_TEXT_NAMES
            if any(is_furniture_name(word, furniture) for word in value.split()):
                return True
    return False


class Tree:
    """Elements in page order (parents before children) and the blocks of text they hold."""

    def __init__(self, page: str):
        self.tags, self.parents, self.dropped, self.article = ["html"], [0], [False], [False]
        self.blocks: list[tuple[int, str, int]] = []  # holding element, text, characters in links
        self.page = page
        self.read()

    def open(self, tag: str, attributes: str, parent: int) -> int:
        inside = self.article[parent] or tag in ("article", "main")
        self.tags.append(tag)
        self.parents.append(parent)
        self.article.append(inside)
        self.dropped.append(self.dropped[parent] or is_boilerplate(tag, attributes, inside))
        return len(self.tags) - 1

    def read(self) -> None:
        stack, pieces, linked, links, page, at = [0], [], 0, 0, self.page, 0
        open_tags = {"html": 1}

        def flush() -> None:
            nonlocal linked
            if pieces:
                text = " ".join(html.unescape("".join(pieces)).split())
                if text:
                    holder = next(n for n in reversed(stack) if n == 0 or self.tags[n] in BLOCK)
                    self.blocks.append((holder, text, min(linked, len(text))))
                pieces.clear()
                linked = 0

        def close(tags: set[str]) -> None:
            """Close the innermost open element of ``tags`` and all within it."""
            while len(stack) > 1:
                tag = self.tags[stack.pop()]
                open_tags[tag] -= 1
                if tag in tags:
                    break

        while token := TOKEN.match(page, at):
            at = token.end()
            ending, tag = token[1], token[2]
            if tag is None:
                if page[token.start()] != "<" or at - token.start() == 1:
                    if not self.dropped[stack[-1]]:
                        pieces.append(token[0])
                        linked += len(token[0]) if open_tags.get("a") else 0
                continue
            tag = tag.lower()
            if tag in RAW and not ending:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
                continue
            if tag == "br":
                pieces.append(" ")
                continue
            if tag in BLOCK:
                flush()
            if ending:
                if open_tags.get(tag):
                    if tag != "html":
                        close({tag})
                continue
            if tag in VOID or tag == "html":
                continue
            if tag in BLOCK and open_tags.get("p"):
                close({"p"})
            elif any(open_tags.get(t) for t in CLOSES.get(tag, ())) and self.tags[stack[-1]] in CLOSES[tag]:
                close(CLOSES[tag])
            stack.append(self.open(tag, token[3], stack[-1]))
            open_tags[tag] = open_tags.get(tag, 0) + 1
        flush()

    def main_blocks(self) -> list[str]:
        """The blocks of the best container and of the elements around it that belong to it."""
        count = len(self.tags)
        points, size, linked = [0.0] * count, [0] * count, [0] * count
        for holder, text, in_links in self.blocks:
            size[holder] += len(text)
            linked[holder] += in_links
            gain = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - in_links / len(text))
            node = self.parents[holder] if self.tags[holder] in PARAGRAPH else holder
            for share in (1, 1 / 2, 1 / 6, 1 / 9):
                points[node] += gain * share
                if node == 0:
                    break
                node = self.parents[node]
        for node in range(count - 1, 0, -1):
            size[self.parents[node]] += size[node]
            linked[self.parents[node]] += linked[node]
        score = [p * (1 - k / s) if s else 0.0 for p, k, s in zip(points, linked, size, strict=True)]
        best = max(range(count), key=score.__getitem__)
        node, above, framed = best, set(), 0
        while node:
            if self.tags[node] in ("article", "main"):
                framed = node
            node = self.parents[node]
            above.add(node)
        best, around = (framed, set()) if framed else (best, above)
        kept = [False] * count
        kept[best] = True
        for node in range(1, count):
            parent = self.parents[node]
            plain = size[node] and linked[node] < size[node] / 4
            if kept[parent] or (framed and plain and self.tags[node] == "article"):
                kept[node] = True
            elif parent in around and node not in around:
                kept[node] = kept[node] or bool(plain)
            if best and parent == self.parents[best]:
                paragraph = self.tags[node] in PARAGRAPH and plain
                kept[node] = kept[node] or score[node] >= max(3, score[best] / 5) or bool(paragraph)
        return [text for holder, text, in_links in self.blocks if kept[holder] or (holder in around and in_links < len(text) / 4)]


def main_text(page: str | None) -> str:
    """The main text of an HTML page, blocks parted by an empty line; empty if there is none."""
    return "\n\n".join(Tree(page).main_blocks()) if page else ""


@F.arrow_udf(StringType())
def extracted(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Id, URL, main ``text`` and its length ``n_chars`` in code points of every page.

    Null, empty and textless pages have an empty text; markup that is cut off
    or badly nested is read as far as it goes.
    """
    texts = pages.select(id_col, url_col, extracted(html_col).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
