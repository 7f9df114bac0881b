"""Main text of web pages by consensus of each host's pages.

Pages of one host share templates, so the place of the article is decided by
all of them. Each page scores its containers by the running text they hold
and names the best one by its generalised path: tags with their classes,
digits removed. In Spark, the pages of a host vote on these paths; each page
is then extracted again from the winning path. A page without it falls back
on its own best container. The place found is widened to the whole article,
so that a title or a lead beside the longest part stays with it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overage_audit.llm.common import materialize

# Quotes hold a value only right after "=" and when they are closed before the next attribute.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')(?=[\s/>])|[^>])*+)>""")
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Their content is not markup, up to the end tag.
RAW = set("script style textarea title noscript iframe xmp noembed noframes".split())
# Start a new block of text; other elements run within one.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = set("article body div main section td".split())
# Hold no text of the page.
UNREAD_TAGS = set("button head iframe noscript object script select style svg template textarea title".split())
# Usually not part of the main text: by tag, and by a word of a class, id or role.
LEFT_OUT_TAGS = set("aside dialog footer form header menu nav".split())
LEFT_OUT_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer header login menu modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo promoted related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
# Readers' words can outweigh an article, unless the name only says whether there are any.
READERS_WORDS = set("comment comments disqus replies reply".split())
STATES = set("closed has no open with without".split())
# Add nothing to the name of a part, as in "promo-box".
PART_WORDS = set("area block bottom box container inner item left list right section slot top unit wrap wrapper".split())
# Elements an opening tag closes when they are open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}


class Place:
    """A generalised path of containers: its last step, and the place around it."""

    __slots__ = ("around", "step", "depth", "inner")

    def __init__(self, around: Place | None = None, step: str = ""):
        self.around, self.step, self.depth = around, step, around.depth + 1 if around else 0
        self.inner: dict[str, Place] = {}

    def enter(self, step: str) -> Place:
        if step not in self.inner:
            self.inner[step] = Place(self, step)
        return self.inner[step]

    def outermost(self) -> Place:
        place = self
        while place.around:
            place = place.around
        return place

    def steps(self) -> list[str]:
        place, steps = self, []
        while place.around:
            steps.append(place.step)
            place = place.around
        return steps[::-1]


# Where a block of text stands, the text, and whether it is only links.
Block = tuple[Place, str, bool]


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name or text, attributes) with kinds text, open, close."""
    at, n = 0, len(html)
    while at < n:
        start = html.find("<", at)
        if start < 0:
            yield "text", html[at:], ""
            return
        if start > at:
            yield "text", html[at:start], ""
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = n if end < 0 else end + 3
        elif html.startswith(("<!", "<?"), start):
            end = html.find(">", start)
            at = n if end < 0 else end + 1
        elif tag := TAG.match(html, start):
            name, at = tag[2].lower(), tag.end()
            yield "close" if tag[1] else "open", name, tag[3]
            if name in RAW and not tag[1]:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                at = end.end() if end else n
                yield "close", name, ""
        elif re.match("/?[a-zA-Z]", html[start + 1:start + 3]):
            return  # a tag that the page ends in
        else:
            yield "text", "<", ""
            at = start + 1


def name_words(names: str) -> list[str]:
    return re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())


def names_left_out(names: str) -> bool:
    """Whether one of the ``names`` of an element calls it a part to leave out,
    as "sidebar" does and "has-sidebar", a layout, does not."""
    for name in names.split():
        words = {w for w in name_words(name) if len(w) > 1}
        if not words.isdisjoint(LEFT_OUT_WORDS) and (
                words <= LEFT_OUT_WORDS | PART_WORDS or not words.isdisjoint(READERS_WORDS) and words.isdisjoint(STATES)):
            return True
    return False


def wrongly_marked(found: list[tuple[int, tuple[int, ...], tuple[int, ...]]], certain: list[bool], titled: set[int],
                   article_marks: list[tuple[int, ...]]) -> set[int]:
    """The marked elements that hold the main text after all.

    ``found`` has the running text of each block, in characters, with the marked
    elements and the articles around it. An element is kept when it holds the
    page's article or most of the running text; one that is ``certain`` to be
    something else by its name must hold the title along with most text.
    """
    kept: set[int] = set()
    sizes = [0.0] * len(article_marks)
    for size, _, articles in found:
        for article in articles:
            sizes[article] += size
    if any(sizes):
        # Teasers and comments can be articles too: in parts to leave out they
        # count a tenth, and must outweigh the text outside such parts.
        weights = [size * 0.1 ** sum(certain[m] for m in marks) for size, marks in zip(sizes, article_marks)]
        best = weights.index(max(weights))
        outside = sum(size for size, marks, _ in found if not any(certain[m] for m in marks))
        if weights[best] > outside or not any(certain[m] for m in article_marks[best]):
            kept.update(article_marks[best])
    while True:
        total, held = 0, defaultdict(int)
        for size, marks, _ in found:
            left_out = [m for m in marks if certain[m] and m not in kept]
            if not left_out:
                total += size
                for m in marks:
                    held[m] += size
            elif len(left_out) == 1:
                held[left_out[0]] += size
        more = {m for m, size in held.items() if m not in kept
                and (m in titled and size > total if certain[m] else 2 * size > total)}
        if not more:
            return kept
        kept |= more


def blocks(html: str) -> list[Block]:
    """The text blocks of a page outside menus, adverts and the like, in page
    order: the generalised path of the elements around each, its text, and
    whether it is only links, as in a menu without a name."""
    # Tag, place, unread, in a link, marked elements and articles around.
    stack: list[tuple[str, Place, bool, bool, tuple[int, ...], tuple[int, ...]]] = []
    outermost, opened = Place(), Counter()
    out: list[Block] = []
    found: list[tuple[int, tuple[int, ...], tuple[int, ...]]] = []
    certain: list[bool] = []
    titled: set[int] = set()
    text: list[str] = []
    article_marks: list[tuple[int, ...]] = []
    running = 0

    def flush() -> None:
        nonlocal running
        words = " ".join(unescape("".join(text)).split())
        if words:
            out.append((stack[-1][1] if stack else outermost, words, not running and not any(opened[h] for h in HEADINGS)))
            found.append((running, *(stack[-1][4:] if stack else ((), ()))))
        text.clear()
        running = 0

    for kind, name, attributes in tokens(html):
        unread = bool(stack) and stack[-1][2]
        if kind == "text":
            if not unread:
                text.append(name)
                if not stack or not stack[-1][3]:
                    running += len(name.strip())
            continue
        if name == "br" and not unread:
            text.append(" ")
        if name in BLOCKS:
            flush()
        if kind == "close":
            left = opened[name] - 1
            while left >= 0 and opened[name] > left:
                opened[stack.pop()[0]] -= 1
            continue
        if name in VOID:
            continue
        closes = CLOSES.get(name, {"p"} if name in BLOCKS else set())
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in closes:
                opened.subtract(s[0] for s in stack[depth:])
                del stack[depth:]
                break
            if stack[depth][0] in CONTAINERS or stack[depth][0] in ("ul", "ol", "table", "dl"):
                break
        unread, link, marks, articles = stack[-1][2:] if stack else (False, False, (), ())
        names = " ".join(m[2].strip("\"'") for m in ATTRIBUTE.finditer(attributes)) if attributes else ""
        words = name_words(names) if names else []
        place = stack[-1][1] if stack else outermost
        if name in CONTAINERS:
            place = place.enter(name + "".join(f".{w}" for w in dict.fromkeys(words)))
        if name in ("main", "article"):
            articles += (len(article_marks),)
            article_marks.append(marks)
        elif name not in ("html", "body"):
            if articles:  # its header has the title
                names = re.sub("header", "", names, flags=re.I)
            # In an article, only a sure name marks a part: "related-work" may be a chapter.
            by_word = names_left_out(names) if articles else not LEFT_OUT_WORDS.isdisjoint(words)
            if name in LEFT_OUT_TAGS and not (articles and name == "header") or by_word:
                marks += (len(certain),)
                certain.append(name in LEFT_OUT_TAGS and name != "form" or by_word and names_left_out(names))
        if name == "h1":
            titled.update(marks)
        opened[name] += 1
        stack.append((name, place, unread or name in UNREAD_TAGS, link or name == "a" and "href" in attributes.lower(),
                      marks, articles))
    flush()
    kept = wrongly_marked(found, certain, titled, article_marks) if certain else set()
    return [block for block, (_, marks, _) in zip(out, found) if kept.issuperset(marks)]


def best_container(page: list[Block]) -> tuple[str, float]:
    """Path and score of the container with the most running text. Text counts
    in full where it stands and a tenth less with each step outwards, so a
    container wins over one inside it only by what else it holds."""
    scores: dict[Place, float] = {}
    for place, text, _ in page:
        at = place
        while at.depth and at not in scores:
            scores[at] = 0.0
            at = at.around
        if place.depth:
            scores[place] += len(text)
    if not scores:
        return "", 0.0
    for place in sorted(scores, key=lambda p: -p.depth):
        if place.depth > 1:
            scores[place.around] += 0.9 * scores[place]
    most = max((score, place.depth) for place, score in scores.items())
    return max("/".join(place.steps()) for place, score in scores.items() if (score, place.depth) == most), most[0]


def inside(page: list[Block], steps: list[str]) -> list[bool]:
    """Whether each block stands within the place at ``steps``."""
    if not page:
        return []
    target = page[0][0].outermost()
    for step in steps:
        if (target := target.inner.get(step)) is None:
            return [False] * len(page)
    known = {target: True}
    for place, _, _ in page:
        climbed = []
        while place not in known and place.depth > target.depth:
            climbed.append(place)
            place = place.around
        known.update(dict.fromkeys(climbed, known.get(place, False)))
    return [known.get(place, False) for place, _, _ in page]


def text_at(page: list[Block], path: str | None) -> str:
    """Text of the article around ``path``, its blocks joined by empty lines;
    when the page has no such path, around its own best container.

    The article is the outermost article or main element there. Without one it
    is all of the page but menus elsewhere, as other parts are left out already.
    """
    for place in (path, best_container(page)[0]):
        steps = place.split("/") if place else []
        if any(here := inside(page, steps)):
            break
    article = next((steps[:i + 1] for i, step in enumerate(steps) if step.split(".")[0] in ("article", "main")), None)
    chosen = inside(page, article) if article else [not only_links or at for (_, _, only_links), at in zip(page, here)]
    return "\n\n".join(text for (_, text, _), taken in zip(page, chosen) if taken)


def host_of(url: str) -> Column:
    """The host in the addresses of column ``url``, in small letters; empty if none."""
    return F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: id, url, ``text`` and ``n_chars``.

    Null and empty pages have an empty text. Pages without a host vote
    together. Rows that repeat an id give a row each.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host_of(url_col).alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = defaultdict(float)
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                for site, html in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    path, score = best_container(blocks(html or ""))
                    if score:
                        votes[site, path] += score
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()),
                 pa.array(votes.values(), pa.float64())], ["host", "path", "score"])

    winners = materialize(
        rows.select("host", "html").mapInArrow(vote, "host string, path string, score double")
        .groupBy("host", "path").agg(F.round(F.sum("score")).alias("score"))
        .groupBy("host").agg(F.max(F.struct("score", "path"))["path"].alias("path")),
        "host-paths",
    )

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = [text_at(blocks(html or ""), path)
                         for html, path in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    [id_col, "url", "text", "n_chars"])

    id_type = pages.schema[id_col].dataType.simpleString()
    return rows.join(winners, "host", "left").select("id", "url", "html", "path").mapInArrow(
        pick, f"`{id_col}` {id_type}, url string, text string, n_chars long")
