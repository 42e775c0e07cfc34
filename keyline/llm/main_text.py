"""Main text of web pages, chosen by the ratios of tag paths.

Text of one kind sits under one kind of tag path: an article's paragraphs
share theirs, and so do the entries of a menu.  For each path from the root to
a block of text, the page's characters outside links and its punctuation are
added up and set against the number of blocks.  A path's two ratios are
smoothed with those of the container around it and fused into one weight.
Where the page's ``article`` and ``main`` elements hold most of the weight,
their paths are the content, and otherwise all paths are, but for those whose
ratio stays below the threshold and those that mark themselves as something
else.  A mark on an element that is wrapped around the content does not count.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keyline.llm.batches import text_slices

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?][^>]*(?:>|\Z)|<[a-zA-Z][^>]*(?:>|\Z)|[^<]+|<""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is no text of the page.
HIDDEN = {"script", "style", "head", "title", "noscript", "template", "textarea", "iframe", "svg", "object", "select", "button"}
#: Elements whose content runs to their end tag, whatever it looks like.
RAW = {"script", "style", "title", "textarea", "iframe"}
#: Elements around the content, never within it.
ASIDE = {"nav", "footer", "aside", "menu", "dialog"}
#: Words in class, id or role that mark a part as something other than content.
MARKED = re.compile(r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscri\w+|nav\w*|menu|breadcrumbs?|sidebar|related|share|sharing|social|comments?|replies|respond|disqus|footer|masthead|site-header|login|search)(?:$|[^a-z])|(?:^|\s)(?:bottom|copyright|colophon|imprint)(?:\s|$)", re.I)
#: Names of a part that holds nothing but readers' comments.
READERS = re.compile(r"(?:^|\s)(?:comments?(?:-(?:area|list|section|thread))?|replies|respond|disqus\w*)(?:\s|$)", re.I)
#: Elements made for the content.
WHOLE = {"article", "main"}
#: Elements within a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track"}
#: Elements that end an open paragraph or entry of their own kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "td", "th", "figcaption", "caption", "summary"}
PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？]")

#: Share of the weight that articles must hold to be all of the content, and of the mean ratio that a path must reach.
ENTER, LEAST = 0.7, 0.05


def blocks_of(page: str) -> list[tuple[tuple[str, ...], tuple[int, ...], str, int]]:
    """The page's blocks of text outside navigation and the like, in order: (path, trail, text, characters in links).

    The trail has a number for each article or main element around the block,
    and a negative one for each element whose names mark it as no content.
    """
    out, stack, hidden, text, links, in_link, count = [], [], 0, [], 0, 0, 0

    def flush() -> None:
        nonlocal text, links
        joined = " ".join("".join(text).split())
        if joined and not any(x[2] for x in stack):
            out.append((tuple(x[1] for x in stack), tuple(x[4] for x in stack if x[4]), joined, links))
        text, links = [], 0

    at = 0
    while m := TOKEN.match(page, at):
        at = m.end()
        tag = m[2]
        if tag is None:
            if page[m.start()] != "<" or m.end() == m.start() + 1:
                if not hidden:
                    piece = html.unescape(m[0])
                    text.append(piece)
                    links += len(piece) if in_link else 0
            continue
        tag = tag.lower()
        if tag == "br" or tag in VOID:
            text.append(" ")
            if tag == "hr":
                flush()
        elif m[1]:
            if tag == "a":
                in_link = max(0, in_link - 1)
            if tag in INLINE:
                continue
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    flush()
                    hidden -= sum(x[3] for x in stack[k:])
                    del stack[k:]
                    break
        elif tag in INLINE:
            in_link += tag == "a"
        else:
            flush()
            in_link = 0
            ends = ENDS.get(tag, {"p"} | ({tag} if tag[0] == "h" and tag in LEAVES else set()))
            if stack and (stack[-1][0] in ends or stack[-1][0] == "p"):
                hidden -= stack.pop()[3]
                if stack and stack[-1][0] in ends:
                    hidden -= stack.pop()[3]
            if tag == "body":
                hidden -= sum(x[3] for x in stack if x[0] == "head")
                stack = [x for x in stack if x[0] != "head"]
            names = " ".join(filter(None, (x for n in NAMES.findall(m[3]) for x in n))) if m[3] else ""
            count += 1
            aside = tag in ASIDE or (tag == "header" and not any(x[0] in WHOLE for x in stack))
            # Comments below an article's text are none of it, however long they are.
            aside = aside or bool(out and READERS.search(names) and {x[4] for x in stack if x[4] > 0} & set(out[-1][1]) and PUNCTUATION.search(out[-1][2]))
            marked = tag == "form" or (names and tag not in ("html", "body") and MARKED.search(names))
            number = count if tag in WHOLE else -count if marked else 0
            stack.append((tag, f"{tag}.{names}" if names else tag, aside, tag in HIDDEN, number))
            hidden += tag in HIDDEN
            if tag in RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                hidden -= stack.pop()[3]
    flush()
    return out


def marks(blocks: list[tuple[tuple[str, ...], tuple[int, ...], str, int]]) -> set[int]:
    """The numbers of marked elements that do stand beside the content.

    Others are wrapped around it: they hold the first article of what surrounds
    them (the page or an outer article) or, where it has none, most of its text.
    """
    chars, around, first = defaultdict(int), {}, {}
    for _, trail, text, links in blocks:
        outer = 0
        for k in (0, *trail):
            chars[k] += max(0, len(text) - links)
            if k > 0:
                first.setdefault(outer, k)
                outer = k
            elif k:
                around[k] = outer
    holds = {k for _, trail, _, _ in blocks for i, k in enumerate(trail) if k < 0 and first.get(around[k]) in trail[i:]}
    return {k for k, outer in around.items() if k not in holds and (outer in first or 2 * chars[k] <= chars[outer])}


def main_text(page: str) -> str:
    """The content of a page, its blocks parted by empty lines."""
    blocks = blocks_of(page)
    beside = marks(blocks)
    blocks = [b for b in blocks if beside.isdisjoint(b[1])]
    own: dict = defaultdict(lambda: [0, 0, 0])
    for path, _, text, links in blocks:
        for total, value in ((0, max(0, len(text) - links)), (1, len(PUNCTUATION.findall(text))), (2, 1)):
            own[path][total] += value
    around: dict = defaultdict(lambda: [0, 0, 0])
    holder = {path: path[:-1] if path and path[-1].split(".")[0] in LEAVES else path for path in own}
    for path, sums in own.items():
        for k in range(3):
            around[holder[path]][k] += sums[k]
    ratio, weight = {}, {}
    for path, (chars, signs, n) in own.items():
        c, s, m = around[holder[path]]
        length, stops = (chars / n + c / m) / 2, (signs / n + s / m) / 2
        ratio[path] = (length * (1 + stops)) ** 0.5
        weight[path] = ratio[path] * chars
    kind = lambda part: part.split(".")[0]
    content = {p for p in own if any(kind(x) in WHOLE for x in p)}
    if not content or sum(weight[p] for p in content) < ENTER * sum(weight.values()):
        content = set(own)
    least = LEAST * sum(ratio.values()) / max(len(ratio), 1)
    # An article keeps its lists of links, and a title may be a link as a whole.
    inside = {p for p in content if ratio[p] >= least or any(kind(x) in WHOLE or kind(x) == "h1" for x in p)}
    return "\n\n".join(text for path, _, text, _ in blocks if path in inside)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its ``n_chars`` for each page's ``html``.

    A null or empty page has an empty text.  Broken markup is read as far as
    it goes.  Repeated rows give repeated results; other columns are dropped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(h or "") for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of the whole ``pages`` table."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"))
