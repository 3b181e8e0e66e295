"""Main text of web pages, by paths that the pages of a host agree on.

Each page scores the containers that hold its text.  Containers are named by
their path of tags and classes, with digits generalised, and Spark adds up the
scores of each path over all pages of a host.  The winning path then says
where every page of that host has its article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.graph import stored
from eventide.operators.joins import enrich_latest

# What stands in a tag after its name.  A quoted value may hold any character.
_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""

# A comment, an element whose content is no text, or a tag.  What is never
# closed reaches to the end of the page.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b{_REST}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_REST})(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that begin and end a block of text; all others stand within a line.
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks that belong to the container around them.
_LEAVES = _HEADINGS | frozenset("p li ul ol dl dt dd blockquote pre table thead tbody tfoot tr td th figure figcaption caption address".split())

#: Elements, and words of classes, ids and roles, that no article text stands in.
_OUTSIDE = frozenset("nav aside footer form menu dialog button head fieldset".split())
_OUTSIDE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices pagination pager popup "
    "promo promoted promotion recommended related reply replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget widgets".split()
)
#: Those of them that don't turn up in the subject of a text: they count with any word beside them.
_BOXES_ONLY = frozenset(
    "ad ads adsense advert adverts advertisement breadcrumb breadcrumbs comments contentinfo disqus gdpr navbar pagination pager "
    "sidebar sponsored".split()
)
#: Words for a place or a part of a page; beside one of them, the others name a box too.
_PARTS = frozenset(
    "area articles bar block body bottom box button buttons container content entry follow form global header icons inner item items "
    "left links list main media message mobile module news outer overlay page panel post posts primary products right secondary section "
    "site stories story title toggle top user videos wrap wrapper".split()
)
#: Names that tell how an element is laid out: it has a sidebar, say, but isn't one.
_LAYOUT = re.compile(r"(?:^|[-_:])(?:has|with|without|no|layout)(?:[-_:]|$)|[-_:](?:page|template|open|closed|enabled|disabled)$")
#: Elements and names that articles usually stand in.
_INSIDE = frozenset("article main content post entry story articlebody body-text".split())
#: Those of them that hold a single article.
_ARTICLES = _INSIDE - {"main", "content"}

# Whether text is shown, stands in a box known by its name alone, in an article
# within such a box, or in no article for certain.
_SHOWN, _BOXED, _HELD, _GONE = range(4)

#: What a container's score keeps of text one level further down.
DEPTH = 0.8
BONUS = 1.5


def names_box(names: list[str]) -> bool | None:
    """Whether classes, ids and roles mark a menu, an advert or the like.

    None if a word for such a box stands beside others that may be a subject, as
    in ``social-history``; then the links in it tell.  Where one of the names is
    usual for an article's container, only a whole name can say otherwise: a post
    may be tagged ``tag-social``.
    """
    if not _OUTSIDE_NAMES.isdisjoint(names):
        return True
    if not _INSIDE.isdisjoint(names):
        return False
    found: bool | None = False
    for name in names:
        words = set(re.split(r"[-_:]+", name))
        if _OUTSIDE_NAMES.isdisjoint(words) or _LAYOUT.search(name):
            continue
        if not _BOXES_ONLY.isdisjoint(words) or all(w.isdigit() for w in words - _OUTSIDE_NAMES - _PARTS):
            return True
        found = None
    return found


def blocks_of(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Blocks of text outside menus, adverts and the like, in page order.

    Each has the path of open block elements, the text with white space as
    single spaces, and how many of its characters are links.  An element whose
    names leave open what it is counts as such a box if a third of its text is
    links.  If no article is found outside boxes known by their names, those are
    taken for wrappers and the articles inside them count.
    """
    blocks = list(_all_blocks(html))
    sizes: dict[int, list[int]] = defaultdict(lambda: [0, 0])
    for _, text, linked, _, doubtful in blocks:
        for element in doubtful:
            sizes[element][0] += len(text)
            sizes[element][1] += linked
    boxes = {element for element, (size, linked) in sizes.items() if 3 * linked >= size}
    blocks = [b for b in blocks if boxes.isdisjoint(b[4])]
    found = any(
        state == _SHOWN and any(not _ARTICLES.isdisjoint(p.split(".")) for p in path if not p.startswith(("html", "body")))
        for path, _, _, state, _ in blocks
    )
    return [(path, text, linked) for path, text, linked, state, _ in blocks if state == _SHOWN or state == _HELD and not found]


def _all_blocks(html: str) -> Iterator[tuple[tuple[str, ...], str, int, int, tuple[int, ...]]]:
    """All blocks but those in no article for certain.

    Each comes with its state and the places of doubtful elements around it.
    """
    path: list[str] = []
    hidden: list[int] = []
    doubtful: list[tuple[int, ...]] = []
    text: list[str] = []
    linked = at = 0
    in_link = False

    def flush():
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        state = hidden[-1] if hidden else _SHOWN
        if joined and state != _GONE:
            yield tuple(path), joined, min(linked, len(joined)), state, doubtful[-1] if doubtful else ()

    def close(end: int):
        del path[end:], hidden[end:], doubtful[end:]

    for found in _MARKUP.finditer(html):
        if found.start() > at:
            text.append(html[at : found.start()])
            linked += in_link * (found.start() - at)
        at = found.end()
        closing, tag, rest = found[2], (found[3] or "").lower(), found[4] or ""
        if tag == "a":
            in_link = not closing
        if tag == "br":
            text.append(" ")
        if tag not in _BLOCKS:
            continue
        yield from flush()
        linked = 0
        if closing:
            same = next((i for i in range(len(path) - 1, -1, -1) if path[i].split(".")[0] == tag), None)
            if same is not None:
                close(same)
        elif tag != "hr":
            if path and path[-1].split(".")[0] in ("p", *_HEADINGS):  # a new block ends an open paragraph
                close(len(path) - 1)
            if tag in ("li", "dt", "dd", "td", "th", "tr") and path and path[-1].split(".")[0] == tag:
                close(len(path) - 1)
            names = [n.lower() for m in _NAMES.finditer(rest) for n in (m[2] or m[3] or m[4] or "").split()] if rest else []
            around = {p.split(".")[0] for p in path}
            state = hidden[-1] if hidden else _SHOWN
            doubts = doubtful[-1] if doubtful else ()
            # A page's header is no article text, but an article's own has its heading and lead.
            if tag in _OUTSIDE or tag == "header" and around.isdisjoint(("article", "main")):
                state = _GONE
            elif tag in ("article", "main"):
                # Comments and teasers can be articles too; their names begin with what they are.
                if state == _BOXED and not any(re.split(r"[-_:]+", n)[0] in _OUTSIDE_NAMES for n in names):
                    state = _HELD
            elif state in (_SHOWN, _HELD) and tag not in ("html", "body"):
                box = names_box(names)
                if box:
                    state = _GONE if "article" in around else _BOXED
                elif box is None:
                    doubts += (found.start(),)
            hidden.append(state)
            doubtful.append(doubts)
            path.append(".".join([tag, *(re.sub(r"\d+", "0", n) for n in names)]))
    if at < len(html):
        text.append(html[at:])
    yield from flush()


def container(path: tuple[str, ...]) -> tuple[str, ...]:
    """The innermost element of a path that isn't a paragraph, list or table."""
    end = len(path)
    while end and path[end - 1].split(".")[0] in _LEAVES:
        end -= 1
    return path[:end]


def scores(html: str) -> dict[str, float]:
    """A score for each path with text below it; more text and fewer links score higher."""
    found: dict[str, float] = defaultdict(float)
    for path, text, linked in blocks_of(html):
        gain, inner = float(len(text) - linked), container(path)
        for end in range(len(inner), 0, -1):
            usual = bool(_INSIDE & set(re.split(r"[.-]", inner[end - 1])))
            found["/".join(inner[:end])] += gain * (BONUS if usual else 1.0)
            gain *= DEPTH
    return found


def enclosing(path: str, tag: str) -> str | None:
    """The outermost element of that tag on a path, with all that is around it."""
    parts = path.split("/")
    return next(("/".join(parts[: i + 1]) for i, part in enumerate(parts) if part.split(".")[0] == tag), None)


def main_text(html: str, winner: str | None) -> str:
    """Blocks of the article that the winning path, or else the page's own best one, lies in.

    A path often wins by the body text alone.  The article around it has the
    heading and the lead too; where they stand before the article, they are
    taken from the first main heading on.
    """
    blocks = [("/".join(path) + "/", text) for path, text, _ in blocks_of(html)]
    if winner is None or not any(path.startswith(winner + "/") for path, _ in blocks):
        own = scores(html)
        winner = max(sorted(own), key=own.get) if own else None
    if winner is None:
        return "\n\n".join(text for _, text in blocks)
    main = enclosing(winner, "main")
    whole = (enclosing(winner, "article") or main or winner) + "/"
    first = next(i for i, (path, _) in enumerate(blocks) if path.startswith(whole))
    before = [(path, text) for path, text in blocks[:first] if main and path.startswith(main + "/") and not enclosing(path, "article")]
    title = next((i for i, (path, _) in enumerate(before) if enclosing(path, "h1")), len(before))
    return "\n\n".join([text for _, text in before[title:]] + [text for path, text in blocks if path.startswith(whole)])


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals: dict[tuple[str, str], float] = defaultdict(float)
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            for path, score in scores(html or "").items():
                totals[host, path] += score
        yield pa.record_batch(
            [pa.array([h for h, _ in totals], pa.string()), pa.array([p for _, p in totals], pa.string()), pa.array(totals.values(), pa.float64())],
            ["host", "path", "score"],
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h or "", w) for h, w in zip(batch["html"].to_pylist(), batch["winner"].to_pylist())]
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages(page_id, url, html)``.

    The text has the article's blocks in page order with an empty line between
    them.  It is empty for a page that is null, empty or has no article.  Pages
    without a host in their url vote together.  Of equal paths the one that
    sorts first wins.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    votes = rows.select("host", "html").mapInArrow(_vote, "host string, path string, score double")
    # Scores are rounded before they are added, so the order of tasks doesn't matter.
    total = votes.groupBy("host", "path").agg(F.sum(F.col("score").cast("decimal(20,2)")).alias("score"))
    winners = stored(total.groupBy("host").agg(F.min_by("path", F.struct(-F.col("score"), "path")).alias("winner")))
    columns = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    # One row per host: pages are only shuffled when there are too many hosts to send to every task.
    return enrich_latest(rows, winners, "host").select("page_id", "url", "html", "winner").mapInArrow(_extract, columns)
