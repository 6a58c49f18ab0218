"""Extracts the main text of web pages with a style tree for each site.

Pages of one host are built from the same templates, so their element trees are
merged: elements with the same tags and classes from the root down are one place
in the site's tree.  What a place shows on all pages tells how important it is:

* content: a text that many pages show in the same place says little about any
  of them (entropy over the pages that hold it);
* presentation: an element whose child elements are arranged in many ways is
  written by people and not by the template.

Places seen on few pages of a host lean on the same places of all hosts, and
rare places count as important until repetition shows otherwise.  Names also
matter: a ``nav``, a ``footer`` or a ``div`` of class ``ad`` needs more than full
importance to stay, text inside ``article`` or ``main`` needs less.  Branches of low
importance are then removed from each page.
"""

from __future__ import annotations

import functools
import hashlib
import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics.llm.stored import stored
from panel_analytics.llm.url_rules import split_url
from panel_analytics.llm.words import slices

LEAST_IMPORTANCE = 0.8
PAGES_TO_TRUST = 50
_DAMPING = 0.9  # weight that content keeps for each further arrangement of child elements

#: Elements that start a new block of text; all others are part of the text around them.
BLOCKS = frozenset("""
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav noscript ol option p pre search
    section select summary table tbody td tfoot th thead tr ul
""".split())
#: Elements whose content is never shown as text.
UNSEEN = frozenset("iframe math object script style svg template textarea title".split())
#: Element names, and words of classes, ids and roles, that mark side matter.
ASIDE = frozenset("""
    ad ads advert advertisement advertising aside banner breadcrumb breadcrumbs button comment comments consent cookie
    cookies dialog disqus footer form head header menu nav navbar navigation newsletter noscript notice popup promo
    related replies search select share sharing sidebar social sponsor sponsored subscribe toolbar widget
""".split())
MAIN = frozenset(["article", "main"])
_NEVER_ASIDE = frozenset(["html", "body", "article", "main"])
#: Elements that end when one of the second set starts, unless one of the third set is open in between.
_ENDED_BY = [
    (("li",), ("li",), ("ul", "ol", "menu")),
    (("dt", "dd"), ("dt", "dd"), ("dl",)),
    (("td", "th"), ("td", "th", "tr", "tbody", "tfoot"), ("table",)),
    (("tr",), ("tr", "tbody", "tfoot"), ("table",)),
    (("option",), ("option",), ("select",)),
    (("head",), ("body",), ()),
]
_NEUTRAL, _SIDE, _MAIN = 0, 1, 2

#: A comment, a tag (quoted attribute values may hold ``>``), another mark-up item, or one cut off by the page's end.
_TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)
    | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<more>(?:[^>"']++|"[^"]*"|'[^']*')*+)>
    | <[a-zA-Z/!?][^>]*(?:>|\Z)""", re.DOTALL | re.VERBOSE)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


@functools.lru_cache(1 << 16)
def _place(parent: int, role: int, tag: str, names: str) -> tuple[int, int, int]:
    """Number and role of an element's place in the tree, and the number of its look."""
    words = re.findall("[a-z]+", names.lower())
    if role != _SIDE and tag not in _NEVER_ASIDE and not ASIDE.isdisjoint([tag, *words]):
        if tag != "header" or role != _MAIN:  # an article's own header holds its heading
            role = _SIDE
    if role == _NEUTRAL and tag in MAIN:
        role = _MAIN
    look = _number(" ".join([tag, *sorted(set(words))]))
    return _number(f"{parent} {look}"), role, look


class _Page:
    """The text blocks of one page, each with its place, and the arrangement of each place's child elements."""

    def __init__(self, source: str):
        self.blocks: list[tuple[int, str]] = []
        self.roles: dict[int, int] = {0: _NEUTRAL}
        self.children: dict[int, list[int]] = {0: []}
        self._open = [("", 0)]
        self._text: list[str] = []
        at = 0
        while tag := _TAG.search(source, at):
            self._text.append(source[at:tag.start()])
            at = tag.end()
            name = (tag["name"] or "").lower()
            if name in UNSEEN and not tag["end"]:
                end = re.compile(rf"</{name}(?![^\s/>])[^>]*>?", re.IGNORECASE).search(source, at)
                at = end.end() if end else len(source)
            elif name == "br":
                self._text.append(" ")
            elif name in BLOCKS:
                self._end_block()
                if tag["end"]:
                    self._close((name,))
                else:
                    self._start(name, tag["more"])
        self._text.append(source[at:])
        self._end_block()

    def _end_block(self):
        text = "".join(self._text)
        self._text = []
        if text and not text.isspace():
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                self.blocks.append((self._open[-1][1], text))

    def _close(self, tags, until=()):
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in tags:
                del self._open[i:]
                return
            if self._open[i][0] in until:
                return

    def _start(self, tag: str, attributes: str):
        if self._open[-1][0] == "p":
            self._open.pop()
        for closed, by, until in _ENDED_BY:
            if tag in by:
                self._close(closed, until)
        parent = self._open[-1][1]
        names = " ".join(_NAMES.findall(attributes)) if attributes else ""
        place, role, look = _place(parent, self.roles[parent], tag, names)
        around = self.children[parent]
        if not around or around[-1] != look:
            around.append(look)
        self.roles[place] = role
        self.children.setdefault(place, [])
        if tag != "hr":
            self._open.append((tag, place))


def _features(batches):
    """What each place shows on each page: its distinct texts, and one row for the arrangement of its children."""
    for batch in batches:
        for a, b in slices(batch.column("html")):
            rows = []
            part = batch.slice(a, b - a)
            for host, source in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                page = _Page(source or "")
                rows += [(host, place, page.roles[place], False, value)
                         for place, value in {(place, _number(text)) for place, text in page.blocks}]
                rows += [(host, place, page.roles[place], True, _number(str(looks)) if (looks := page.children[place]) else 0)
                         for place in {place for place, _ in page.blocks}]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["host", "place", "role", "arranged", "value"])


def _importance(seen: DataFrame, *keys: str) -> DataFrame:
    """How important each place is (0 to 1) and the number of pages that have it."""
    n, arranged = F.col("n"), F.col("arranged")
    sums = seen.groupBy(*keys).agg(
        F.sum(F.when(arranged, n)).alias("pages"),
        F.count_if(arranged).alias("arrangements"),
        F.max(arranged & (F.col("value") != 0)).alias("has_children"),
        F.sum(F.when(arranged, n * F.log(n))).alias("arranged_log"),
        F.count_if(~arranged).alias("texts"),
        F.sum(F.when(~arranged, F.log(n))).alias("text_log"))
    most = F.log("pages")  # entropy of a text that every page shows
    content = 1 - F.col("text_log") / F.col("texts") / most
    presentation = (most - F.col("arranged_log") / F.col("pages")) / most
    weight = F.pow(F.lit(_DAMPING), F.col("arrangements"))
    both = F.when(F.col("has_children"), (1 - weight) * presentation + weight * content).otherwise(content)
    return sums.select(*keys, "pages", F.when(F.col("pages") > 1, both).otherwise(1.0).alias("importance"))


def site_branches(pages: DataFrame) -> DataFrame:
    """``(host, place, importance)`` for every place of text in the merged trees of ``pages(host, html)``."""
    rows = pages.select("host", "html").mapInArrow(
        _features, "host string, place long, role int, arranged boolean, value long")
    seen = stored(rows.groupBy("host", "place", "role", "arranged", "value").agg(F.count("*").alias("n")), "site-trees")
    everywhere = seen.groupBy("place", "role", "arranged", "value").agg(F.sum("n").alias("n"))
    trust = PAGES_TO_TRUST
    usual = _importance(everywhere, "place", "role").select(
        "place", "role", ((F.col("pages") * F.col("importance") + trust) / (F.col("pages") + trust)).alias("usual"))
    own = _importance(seen, "host", "place", "role").join(usual, ["place", "role"])
    mixed = (F.col("pages") * F.col("importance") + trust * F.col("usual")) / (F.col("pages") + trust)
    return own.select("host", "place", F.when(F.col("role") == _SIDE, mixed / 2).when(
        F.col("role") == _MAIN, (1 + mixed) / 2).otherwise(mixed).alias("importance"))


def _extract(batches):
    for batch in batches:
        for a, b in slices(batch.column("html")):
            part = batch.slice(a, b - a)
            texts = []
            for source, removed in zip(part.column("html").to_pylist(), part.column("removed").to_pylist()):
                removed = frozenset(removed or ())
                texts.append("\n\n".join(text for place, text in _Page(source or "").blocks if place not in removed))
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages(page_id, url, html)``.

    Returns ``page_id``, ``url``, ``text`` (blocks in page order, an empty line between
    them, white space inside them made one blank) and ``n_chars`` (code points).  A
    null or empty page gives an empty text, a null ``url`` or one without ``://``
    belongs to the host ``''``, and repeated rows each give a row.
    """
    own = pages.select("page_id", "url", "html", split_url(F.col("url"))[0].alias("host"))
    removed = site_branches(own).where(F.col("importance") < LEAST_IMPORTANCE).groupBy("host").agg(
        F.collect_list("place").alias("removed"))
    kind = {name: pages.schema[name].dataType.simpleString() for name in ("page_id", "url")}
    return own.join(removed, "host", "left").select("page_id", "url", "html", "removed").mapInArrow(
        _extract, f"page_id {kind['page_id']}, url {kind['url']}, text string, n_chars long")
