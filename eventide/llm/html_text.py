"""Main text of web pages by a vote of each site's pages.

Pages of one host share a layout.  Every page scores its containers by the prose
they hold and votes for the path of the best, with the title and lead around it; the
host's winning path then tells where the text is on all its pages, also on those where
the score alone would err.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import keep, read_table
from eventide.operators.joins import broadcast_if_small

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?][^>]*>", re.S | re.I)
#: A tag that the end of the page breaks off.
BROKEN_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
CONTAINERS = frozenset("html body main article section div form td blockquote".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that never hold main text.
NEVER = frozenset("head nav footer button select".split())
#: Elements that seldom hold main text, and words in class, id or role that say the same.
OUTSIDE = frozenset("header aside form menu dialog".split())
REPLIES = frozenset("comment comments disqus replies reply respond".split())
OUTSIDE_NAMES = REPLIES | frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent contentinfo cookie cookies "
    "footer header menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Of these, the ones that sites also put around whole articles.
WRAPPERS = frozenset("form widget".split())
#: A name that begins so tells how the page looks, as has-sidebar does, and is no sign.
STATES = ("has-", "with-", "no-", "without-")
#: A name is no sign against text if it marks more than this share of a page's prose.  Readers' replies are
#: prose too, so their names need almost all of it.  So do the names of wrappers around less text than
#: LEAST_PROSE; other names around so little text are right: it is an advert or a notice.
MOST, NEARLY_ALL, LEAST_PROSE = 0.5, 0.9, 250
#: A run of text outside headings and links counts as prose from so many characters on.
LEAST_RUN = 40
CLOSED_BY = {"p": CONTAINERS | frozenset("p ul ol table h1 h2 h3 h4 h5 h6 pre hr".split()),
             "li": frozenset(["li"]), "td": frozenset(["td", "tr", "th"]), "tr": frozenset(["tr"])}


class Container(NamedTuple):
    """All elements of a page with the same path: the containers from the root, each by tag and class words.

    Numbers in class names are left out, so they do not tell pages apart.
    """

    parent: int
    label: str
    depth: int
    in_article: bool
    around: bool  # on the way to the chosen path
    inside: bool  # at or below the chosen path


class Piece(NamedTuple):
    """A run of text with the number of its container and the names against it."""

    container: int
    signs: frozenset[str]
    link: bool
    heading: bool
    text: str


class Page(NamedTuple):
    """Pieces in page order; a container's number is higher than its parent's, the root is its own parent."""

    containers: list[Container]
    pieces: list[Piece]

    def path(self, number: int) -> str:
        labels = []
        while number:
            labels.append(self.containers[number].label)
            number = self.containers[number].parent
        return "".join(f"/{label}" for label in reversed(labels))


def names_of(attributes: str) -> list[str]:
    return " ".join("".join(found) for found in NAMES.findall(attributes)).lower().split()


def sign_in(name: str) -> str | None:
    """What a name says against the text: ``x-widget`` for ``x-widget-text``, the whole name if it begins so."""
    for word in () if name.startswith(STATES) else re.finditer(r"[a-z]+", name):
        if word[0] in OUTSIDE_NAMES:
            return name[:word.end()] if word.start() else name
    return None


def parse(page: str, chosen: str | None = None) -> Page:
    """The text of a page without elements that never hold main text.

    Names of containers around the ``chosen`` path are no signs against text.
    """
    steps = (chosen or "").split("/")
    containers = [Container(0, "", 0, False, True, False)]
    numbers: dict[tuple[int, str], int] = {}
    found: list[Piece] = []
    stack: list[tuple] = [("", 0, frozenset(), False, False, False)]  # tag, container, signs, in a link, in a heading, never text
    opened: dict[str, int] = defaultdict(int)
    end = 0

    def text(raw: str) -> None:
        if raw and not stack[-1][5]:
            found.append(Piece(*stack[-1][1:5], " " if raw.isspace() else raw))

    def enter(parent: int, label: str) -> int:
        number = numbers.setdefault((parent, label), len(containers))
        if number == len(containers):
            above = containers[parent]
            depth = above.depth + 1
            around = above.around and depth < len(steps) and steps[depth] == label
            containers.append(Container(parent, label, depth, above.in_article or is_article(label), around,
                                        above.inside or (around and depth == len(steps) - 1)))
        return number

    def leave(at: int) -> None:
        for tag, *_ in stack[at:]:
            opened[tag] -= 1
        del stack[at:]

    for token in TOKEN.finditer(page):
        text(page[end:token.start()])
        end = token.end()
        tag = (token[3] or "").lower()
        if tag and tag not in INLINE and not stack[-1][5]:
            found.append(Piece(*stack[-1][1:5], " "))
        if not tag or (tag in EMPTY):
            continue
        if token[2]:
            # The end of an inner element does not close a container around it.
            if opened[tag]:
                outer, at = tag in CONTAINERS or tag in OUTSIDE or tag in NEVER, len(stack) - 1
                while stack[at][0] != tag and (outer or stack[at][0] not in CONTAINERS):
                    at -= 1
                if stack[at][0] == tag:
                    leave(at)
            continue
        while len(stack) > 1 and tag in CLOSED_BY.get(stack[-1][0], ()):
            leave(len(stack) - 1)
        _, number, signs, link, heading, never = stack[-1]
        in_article = containers[number].in_article
        names = names_of(token[4]) if token[4] else []
        if tag in CONTAINERS:
            number = enter(number, ".".join([tag, *re.findall("[a-z]+", " ".join(names))]))
        if not (tag in CONTAINERS and containers[number].around):
            # The header of an article holds its title, and a heading may be named after its section's header.
            new = {f"<{tag}>"} if tag in OUTSIDE and not (tag == "header" and in_article) else set()
            if names and tag not in ("html", "body"):
                new |= {sign for sign in map(sign_in, names) if sign and not (tag in HEADINGS and sign.endswith("header"))}
            if not new <= signs:
                signs = signs | new
        opened[tag] += 1
        stack.append((tag, number, signs, link or tag == "a", heading or tag in HEADINGS, never or tag in NEVER))
    text(BROKEN_TAG.sub("", page[end:]))
    return Page(containers, found)


def main_pieces(page: str, chosen: str | None = None) -> Page:
    """The page with only the pieces that have no valid sign against them.

    A sign is not valid if it marks most of the prose, or belongs to a container
    around the ``chosen`` one.
    """
    parsed = parse(page, chosen)
    prose: dict[frozenset[str], int] = defaultdict(int)
    for piece in parsed.pieces:
        if not piece.link and piece.text != " ":
            prose[piece.signs] += len(piece.text)
    marked: dict[str, int] = defaultdict(int)
    for names, size in prose.items():
        for name in names:
            marked[name] += size
    words = {name: frozenset(re.findall("[a-z]+", name)) for name in marked}
    reply = lambda name: not REPLIES.isdisjoint(words[name])
    void: set[str] = set()
    for name in sorted(marked, key=lambda name: (reply(name), -marked[name], name)):
        short = marked[name] < LEAST_PROSE
        if marked[name] >= LEAST_RUN if short and words[name] & (OUTSIDE | OUTSIDE_NAMES) <= WRAPPERS else not short:
            rest = sum(size for names, size in prose.items() if name not in names and names <= void)
            if marked[name] > (NEARLY_ALL if short or reply(name) else MOST) * (marked[name] + rest):
                void.add(name)
    return parsed._replace(pieces=[piece for piece in parsed.pieces if piece.signs <= void])


def is_article(label: str) -> bool:
    return label.startswith(("article", "main"))


def best_container(page: Page) -> int | None:
    """The container with the best score.

    Text counts fully for its container and half for the next one up; link text counts against it.
    """
    scores: dict[int, float] = defaultdict(float)
    for piece in page.pieces:
        if piece.text != " ":
            weight = len(piece.text) * (-1 if piece.link else 1)
            scores[piece.container] += weight
            scores[page.containers[piece.container].parent] += weight / 2
    for number in scores:
        if is_article(page.containers[number].label):
            scores[number] *= 1.5
    scores = {number: score for number, score in scores.items() if score > 0}
    return max(scores, key=lambda number: (scores[number], number)) if scores else None


def main_container(page: Page) -> int | None:
    """The best container, widened to those around it that add mostly prose: titles, leads, short sections.

    The enclosing article or main element is the widest; ``body`` holds the whole page, so it is never widened to.
    Headings and longer runs of text are prose, links and short labels are not.
    """
    best = outer = best_container(page)
    if best is None:
        return None
    size, prose = [0] * len(page.containers), [0] * len(page.containers)
    for piece in page.pieces:
        if piece.text != " ":
            size[piece.container] += len(piece.text)
            if not piece.link and (piece.heading or len(piece.text) >= LEAST_RUN):
                prose[piece.container] += len(piece.text)
    for number in range(len(page.containers) - 1, 0, -1):
        size[page.containers[number].parent] += size[number]
        prose[page.containers[number].parent] += prose[number]
    while outer and not is_article(page.containers[outer].label):
        outer = page.containers[outer].parent
        if page.containers[outer].label.partition(".")[0] in ("", "html", "body"):
            break
        if 2 * (prose[outer] - prose[best]) > size[outer] - size[best]:
            best = outer
    return best


def page_path(page: Page) -> str | None:
    """The path of the page's main container."""
    number = main_container(page)
    return None if number is None else page.path(number)


def text_at(page: str, path: str | None) -> str:
    """The text under ``path``, or under the page's own best path if it has none there."""
    page_at = main_pieces(page, path)
    parts = [piece.text for piece in page_at.pieces if page_at.containers[piece.container].inside]
    if all(map(str.isspace, parts)):
        own_page = main_pieces(page)
        own, inside = main_container(own_page), []
        for number, container in enumerate(own_page.containers):
            inside.append(number == own or (number > 0 and inside[container.parent]))
        parts = [piece.text for piece in own_page.pieces if inside[piece.container]]
    return " ".join(html.unescape("".join(parts)).split())


def host_of(url: str = "url"):
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    A null or empty page has an empty text; pages without a host vote together.
    Repeated rows vote and come out each; other columns are ignored.
    """

    def vote(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array([page_path(main_pieces(page.as_py() or "")) for page in batch.column("html")], pa.string())],
                ["host", "path"])

    def extract(batches):
        for batch in batches:
            texts = [text_at(page.as_py() or "", path.as_py()) for page, path in zip(batch.column("html"), batch.column("path"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    pages = pages.select("page_id", "url", "html", host_of().alias("host"))
    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string").where("path is not null")
    votes = votes.groupBy("host", "path").agg(F.count("*").alias("n"))
    winners = keep(votes.groupBy("host").agg(F.max(F.struct("n", "path")).alias("best")).select("host", "best.path"), "paths")
    return pages.join(broadcast_if_small(winners), "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        extract, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_table(spark, folder, "pages"))
