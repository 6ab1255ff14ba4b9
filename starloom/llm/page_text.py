"""The main text of web pages: differences to pages with near urls, guided by page structure.

Elements that never hold an article's text are left out by name or class. Site
templates remain, so pages are sorted by host and path, and each is aligned with
a page before and one after it on the same host by a longest common subsequence
of lines: lines in it belong to the template and are deleted. Lines inside an
``article`` or ``main`` element are never deleted, as articles may quote the
same passage. Copies and near copies tell nothing about a template, so they are
passed over, however many they are, for the nearest page that shares less than
half of the text. Where a host has none, the page that shares least is taken,
unless it is a near copy: then structure alone decides, and the text is what the
article element holds, or the whole page without one.

Pages are range-partitioned by host and path, so a host may hold any share of
them. Pages are compared within their partition, in order and then in reverse,
with a few remembered pages that are no near copies of each other.
A null page is empty. Repeated rows give one result each, an empty table none.
Pages are read whole in time that grows with their length, broken markup too.
Extra columns are ignored.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.shared import bounded_batches
from starloom.llm.url_filter import with_host_and_path

DIFFERENT, COPY = 0.5, 0.8  # pages share less than this part of the text; near copies share this part or more
HELD_PAGES = 8
VALUE_OR_END = re.compile(r"=\s*[\"']|>")
TAG = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)|[!?])")
CLASSES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements whose content is raw text up to their closing tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
# Elements that hold no article text.
OUTSIDE = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = set(
    "address article blockquote body dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr li "
    "main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Names in a class, id or role that mark parts around an article, alone or with words of layout: "cookie-bar", but not
# "share-price".
AROUND = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo "
    "related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
LAYOUT = set("area bar block bottom box container content footer group header inner item items left link links list outer "
             "page panel right section site top wrap wrapper".split())
# Elements that end where one of these begins, as their closing tags may be left out.
SIBLINGS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
    **dict.fromkeys(["thead", "tbody", "tfoot"], {"td", "th", "tr", "thead", "tbody", "tfoot"}),
}


def tags_of(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """(start, end, name, closing, attributes) of each tag; comments and the like have no name.

    No character is searched for a second time once it is known that none follows, so the time grows with the
    page's length also if tags, quotes or comments never end.
    """
    at, missing = 0, set()

    def after(what: str, start: int) -> int:
        """The place after the next such text, or -1."""
        place = -1 if what in missing else page.find(what, start)
        if place < 0:
            missing.add(what)
        return place + len(what) if place >= 0 else -1

    while tag := TAG.search(page, at):
        if page.startswith("<!--", tag.start()):
            at = after("-->", tag.end())
            at = at if at >= 0 else len(page)
            yield tag.start(), at, "", False, ""
            continue
        at = tag.end()
        while (part := VALUE_OR_END.search(page, at)) and part[0] != ">":
            closed = after(part[0][-1], part.end())
            at = closed if closed >= 0 else part.end()
        if not part:
            return  # what follows is text
        at = part.end()
        yield tag.start(), at, (tag[2] or "").lower(), bool(tag[1]), page[tag.end() : part.start()]


def marks_surroundings(attributes: str) -> bool:
    """Whether a class, id or role names a part that stands around articles."""
    names = " ".join("".join(m) for m in CLASSES.findall(attributes)).lower().split() if "=" in attributes else ()
    words = [set(re.split(r"[-_]+", name)) for name in names]
    return any(w & AROUND and w <= AROUND | LAYOUT for w in words)


def lines_of(page: str) -> tuple[list[str], list[str], list[bool]]:
    """The text by structure alone, every block that structure does not rule out, and which of them an article holds."""
    lines: list[tuple[str, bool]] = []
    parts: list[str] = []
    inside = skipped = False
    opened: list[tuple[str, bool, bool]] = []  # elements that matter, with ``inside`` and ``skipped`` around them
    count: dict[str, int] = {}
    at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, inside))
        parts.clear()

    def leave(name: str) -> None:
        """End the open elements up to the last one of this name."""
        nonlocal inside, skipped
        last = ""
        while last != name:
            last, inside, skipped = opened.pop()
            count[last] -= 1

    raw = ""
    for start, end, name, closing, attributes in tags_of(page):
        if raw:  # nothing but its closing tag ends such an element
            raw = "" if closing and name == raw else raw
            at = end
            continue
        if not skipped:
            parts.append(page[at:start])
        at = end
        if not name:
            continue
        if name in RAW:
            raw = "" if closing else name
            continue
        if name in BLOCKS or name in OUTSIDE:
            close()
            if count.get("p") and not closing:
                leave("p")
            while not closing and opened and opened[-1][0] in SIBLINGS.get(name, ()):
                leave(opened[-1][0])
        if name == "br" and not skipped:
            parts.append(" ")
        if closing:
            if count.get(name):
                leave(name)
            continue
        article = name in ("article", "main")
        beside = name in OUTSIDE or (name == "header" and not inside)
        beside = beside or (not article and name not in ("html", "body") and marks_surroundings(attributes))
        if name not in VOID and (skipped or beside or article or name in BLOCKS):
            opened.append((name, inside, skipped))
            count[name] = count.get(name, 0) + 1
            inside, skipped = inside or article, skipped or beside
    if not (raw or skipped):
        parts.append(page[at:])
    close()
    every, within = [line for line, _ in lines], [within for _, within in lines]
    return by_structure(every, within), every, within


def by_structure(lines: list[str], within: list[bool]) -> list[str]:
    """The lines within an article element, or all lines of a page without one."""
    return [line for line, own in zip(lines, within) if own] or lines


def common_lines(first: list[str], second: list[str]) -> set[int]:
    """Positions in ``first`` of a longest common subsequence of the two."""
    places: dict[str, list[int]] = {}
    for k, line in enumerate(second):
        places.setdefault(line, []).append(k)
    ends: list[int] = []  # least last position in ``second`` for each length
    chains: list[tuple] = []
    for k, line in enumerate(first):
        for place in reversed(places.get(line, ())):
            length = bisect_left(ends, place)
            chain = (k, chains[length - 1] if length else None)
            if length == len(ends):
                ends.append(place)
                chains.append(chain)
            else:
                ends[length], chains[length] = place, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def shared_with(lines: list[str], others: list[list[str]]) -> tuple[float, list[int]]:
    """The share of the text, and its lines, that the nearest page of another content has too.

    ``others`` are pages in order of nearness. One that shares less than half of the text is
    taken first; without one, the page that shares least.
    """
    size, least = sum(map(len, lines)), (1.0, [])
    for other in others:
        common = sorted(common_lines(lines, other))
        least = min(least, (sum(len(lines[k]) for k in common) / size, common), key=lambda x: x[0])
        if least[0] < DIFFERENT:
            break
    return least


def without_template(
    lines: list[str], others: list[list[str]], *found: tuple[float, list[int]], within: list[bool] | None = None
) -> list[str]:
    """The lines that no page of another content shares in order, among ``others`` or as ``found`` before.

    Lines ``within`` an article stay. Without a page of another content, structure decides.
    """
    within = within or [False] * len(lines)
    found = [shared_with(lines, others), *found]
    best = min(share for share, _ in found)
    used = [common for share, common in found if share < DIFFERENT or share == best < COPY]
    if not used:
        return by_structure(lines, within)
    shared = set().union(*used)
    return [line for k, line in enumerate(lines) if within[k] or k not in shared]


def remember(held: list[list[str]], lines: list[str]) -> None:
    """Put a page before those held, in place of its copies; if there are too many, similar ones go first."""
    size = sum(map(len, lines))
    shares = [sum(len(lines[k]) for k in common_lines(lines, other)) / size for other in held]
    kept = [k for k, share in enumerate(shares) if share < COPY]
    if len(kept) >= HELD_PAGES:
        kept.remove(max((k for k in kept if shares[k] >= DIFFERENT), default=kept[-1]))
    held[:] = [lines, *(held[k] for k in kept)]


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""
    names = ["page_id", "url", "host", "path", "lines", "within", "share", "common"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.bool_()), pa.float64(), pa.list_(pa.int32())]

    def forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, held = None, []
        for batch in batches:
            rows = []
            for page_id, url, page, own, path in zip(*(c.to_pylist() for c in batch.columns)):
                if own != host:
                    host, held = own, []
                _, lines, within = lines_of(page or "")
                found = (1.0, [])
                if lines:
                    found = shared_with(lines, held)
                    remember(held, lines)
                rows.append((page_id, url, own, path, lines, within, *found))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    def backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, held = None, []
        for batch in batches:
            texts = []
            for own, lines, within, *before in zip(*(batch.column(k).to_pylist() for k in (2, 4, 5, 6, 7))):
                if own != host:
                    host, held = own, []
                text = without_template(lines, held, tuple(before), within=within) if lines else []
                if lines:
                    remember(held, lines)
                texts.append("\n\n".join(text))
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    bounded_batches(pages.sparkSession)
    keyed = with_host_and_path(pages.select("page_id", "url", "html"))
    order = ["host", "path", "page_id"]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("page_id", "url", "html", "host", "path")
    schema = "page_id bigint, url string, host string, path string, lines array<string>, within array<boolean>, share double, common array<int>"
    found = ordered.mapInArrow(forwards, schema).sortWithinPartitions(*map(F.desc, order))
    return found.mapInArrow(backwards, "page_id bigint, url string, text string, n_chars bigint")
