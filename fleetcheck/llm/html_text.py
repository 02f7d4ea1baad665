"""Main text of web pages: flat text blocks, kept or dropped by a decision tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose content is never text of the page.
_SILENT = "script|style|noscript|template|svg|math|iframe|object|title|select|textarea|button"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SILENT})\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*)>|<[/!?][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base col embed hr img input link meta param source track wbr br p dt dd option".split())
#: Elements, and words in class, id or role, that mark what surrounds an article.
_FRAME_TAGS = frozenset("head nav header footer aside form dialog menu".split())
_FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie "
    "cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice popup promo promoted "
    "related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Of these, the ones whose articles aren't the page's own: reader comments, teasers and the like.
_OTHER_TEXTS = _FRAME_TAGS - {"form"} | frozenset(
    "ad ads advert adverts advertisement comment comments complementary disqus footer menu nav navbar navigation promo "
    "promoted related replies sidebar sponsor sponsored widget".split())
#: Names that tell a page's layout, topic or state, such as has-sidebar, tag-cookies and comments-open, and not what
#: an element holds.
_LAYOUT = re.compile(
    r"(?<![\w-])(?:(?:has|no|with|without|tags?|category|cat|topic|label|status|type|format|keyword)[-_][\w-]*"
    r"|[\w-]*[-_](?:open|opened|closed|enabled|disabled|allowed|on|off))(?![\w-])", re.IGNORECASE)


class Block(NamedTuple):
    """A run of text between two block-level tags, and what the tree looks at."""

    text: str
    words: int
    link_density: float
    heading: bool
    in_article: bool
    in_frame: bool


def text_blocks(page: str | None) -> list[Block]:
    """The page's blocks in order, with character references decoded and white space made single spaces.

    Inline elements and line breaks don't end a block. Unclosed elements end
    with the element around them. Blocks without text are left out. A form that
    holds most of the page's words is no frame, nor is what surrounds the main
    element or the page's own article.
    """
    page = page or ""
    blocks: list[Block] = []
    # (tag, in an article, in a frame, in a frame with texts of others, number of the form)
    around: list[tuple[str, bool, bool, bool, int]] = []
    outside = ("", False, False, False, 0)
    forms, in_forms = 0, []
    words: list[str] = []
    marked = False  # whether a paragraph's own names mark it as frame
    linked, in_link, heading, at = 0, False, False, 0
    parts: list[str] = []

    def add(raw: str) -> int:
        parts.append(raw)
        return len(html.unescape(raw).split()) if in_link else 0

    def close() -> None:
        nonlocal linked, in_link
        words[:] = html.unescape("".join(parts)).split()
        if words:
            _, article, frame, _, form = around[-1] if around else outside
            in_forms.append(form)
            blocks.append(Block(" ".join(words), len(words), min(1.0, linked / len(words)), heading, article, frame or marked))
        parts.clear()
        linked, in_link = 0, False

    for tag in _MARKUP.finditer(page):
        linked += add(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name in _INLINE:
            if name == "a":
                in_link = not tag[2]
            elif name == "br":
                parts.append(" ")
            continue
        if not name:
            continue
        close()
        marked = False
        heading = not tag[2] and name in ("h1", "h2", "h3", "h4", "h5", "h6")
        if tag[2]:
            open_at = next((i for i in range(len(around) - 1, -1, -1) if around[i][0] == name), None)
            if open_at is not None:
                del around[open_at:]
            continue
        names = set(re.split(r"[^a-z]+", _LAYOUT.sub(" ", " ".join(_NAMES.findall(tag[4]))).lower()))
        if name in _VOID:
            marked = bool(names & _FRAME_NAMES)
        elif not tag[4].endswith("/"):
            if name == "li":  # ends the item before it
                tags = [a[0] for a in around]
                last = len(tags) - 1 - tags[::-1].index("li") if "li" in tags else len(tags)
                if not {"ul", "ol"} & set(tags[last:]):
                    del around[last:]
            _, article, frame, others, form = around[-1] if around else outside
            if name in ("html", "body") or name == "article" and not article and not others:
                names = set()
            if name == "main" or name == "article" and not article and not others:
                frame, others, form = False, False, 0
            if name == "form":
                forms += 1
                form = forms
            # An article's own header holds its title.
            marks = names & _FRAME_NAMES | ({name} & _FRAME_TAGS - {"form"} if not (name == "header" and article) else set())
            around.append((name, article or name in ("article", "main"), frame or bool(marks),
                           others or bool(marks & _OTHER_TEXTS), form))
    linked += add(page[at:])
    close()
    in_form = Counter()
    for block, form in zip(blocks, in_forms, strict=True):
        in_form[form] += block.words
    small = {form for form, n in in_form.items() if form and 2 * n <= in_form.total()}
    return [b._replace(in_frame=b.in_frame or form in small) for b, form in zip(blocks, in_forms, strict=True)]


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row for each block: its own words, link density and surroundings, and its neighbours' words and links."""
    own = np.array([(b.words, b.link_density, b.heading, b.in_article, b.in_frame) for b in blocks], float).reshape(-1, 5)
    around = np.vstack([np.zeros((1, 2)), own[:, :2], np.zeros((1, 2))])
    return np.hstack([own, around[:-2], around[2:]])


#: Pages made up for training: markup, and for each of its blocks whether it is main text (1) or not (0).
LABELLED_PAGES = [
    ("<nav><a href=/>Home</a></nav><article><h1>Storm closes the coast road</h1><p>Waves broke over the wall on "
     "Monday night and left stones on the road.</p><p>Nobody was hurt.</p></article><footer>All rights reserved by "
     "the paper and its writers since 1980</footer>", "01110"),
    ("<header>The Daily Example, news from the valley</header><main><h2>Bread in an hour</h2><p>Mix flour, water and "
     "yeast, and leave the dough in a warm place.</p><p>Bake.</p><aside>Buy our new oven, now at half the price "
     "until the end of May</aside></main>", "01110"),
    ("<article><p>The <a href=/c>council</a> met.</p><p><a href=/minutes>Read the minutes</a></p><div class=comments>"
     "<p>I was there and it was much longer than this report says it was.</p><p>Agreed</p></div></article>", "1100"),
    ("<article><div class=ad>A watch for every day of the year, delivered to your door</div><p>Rain.</p><ul><li>Take a "
     "coat</li><li>Take a hat</li></ul></article><form>Your address for our weekly letter<p>Send</p></form>", "011100"),
    ("<div><a href=/1>News</a></div><div><a href=/2>Sport</a> | <a href=/3>Weather</a></div><div>The museum opens its "
     "new hall on Friday, and entry is free for all visitors during the first week.</div><div>The old hall stays "
     "closed until spring while workers mend the roof and the windows.</div><div>Terms</div>", "00110"),
    ("<table><tr><td><a href=/a>Up</a></td><td>Page 3 of 9</td></tr></table><div>She walked down to the harbour before "
     "dawn, as she had every day since the boats left.</div><div>No light showed on the water, and no bell rang from "
     "the point that morning.</div><div><a href=/n>Next chapter of the book</a></div>", "00110"),
    ("<div id=cookie-notice>We use cookies to remember what you like and to count our readers</div><div>Contact</div>"
     "<div>Our laboratory measures the air at forty places and publishes every value within the hour.</div>", "001"),
    ("<div><a href=/x>Read also: the ten bridges that every visitor to the old town should cross before noon</a></div>"
     "<div>The ferry leaves at six and reaches the island shortly after sunrise when the sea is calm.</div><div>Dress "
     "warmly.</div><div>Tickets are sold on board, and children under seven travel free on all days of the week.</div>"
     "<div><a href=/y>More stories about boats, islands and the people who have lived on them for years</a></div>",
     "01110"),
    ("<nav>Start<p>The paper<p>Events in the valley and beyond, week by week</nav><article><h1>A walk</h1><p>Go.</p>"
     "<p>Turn left.</p><p>Cross the small bridge.</p><p>Then follow the stream up to the mill.</p><p>Stop.</p><p>Look "
     "back at the village and its church.</p><p><a href=/m>Map</a></p><p><a href=/k>Photographs of the walk</a></p>"
     "<p>From the mill a path leads through the wood, past three farms, and down to the station.</p><p>Rest.</p><p>The "
     "last train leaves at nine.</p></article><footer>Printed in the valley<p>Letters are welcome</footer>",
     "00011111111111100"),
    ("<body class='blog has-sidebar'><div><a href=/>All posts</a></div><article><p>The first swallows came back to the barn "
     "on Tuesday, ten days earlier than last year.</p><p>They will stay until the nights turn cold in September.</p>"
     "</article><div class=sidebar>Older posts about birds, barns and the weather of the valley</div></body>", "0110"),
    ("<form action=/page.aspx><div><a href=/>Start</a> | <a href=/news>News</a></div><div>The bridge over the mill stream "
     "is closed to lorries while its two middle arches are repaired.</div><div>Cars may cross at walking pace between six "
     "in the morning and ten at night.</div><div>Imprint</div></form>", "0110"),
]


def grow_tree(rows: np.ndarray, labels: np.ndarray, least: int = 1) -> tuple | bool:
    """A decision tree by Gini impurity: (feature, threshold, tree up to it, tree above it), or a decision."""
    if len(set(labels.tolist())) < 2 or len(labels) < 2 * least:
        return bool(labels.mean() >= 0.5)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= threshold
            sides = [labels[low], labels[~low]]
            if min(map(len, sides)) >= least:
                impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in sides)
                if best is None or impurity < best[0] - 1e-12:
                    best = (impurity, feature, threshold, low)
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, threshold, low = best
    return feature, threshold, grow_tree(rows[low], labels[low], least), grow_tree(rows[~low], labels[~low], least)


def trained_tree(pages: list[tuple[str, str]] = LABELLED_PAGES) -> tuple | bool:
    """The tree for pages labelled block by block."""
    rows = np.vstack([block_features(text_blocks(page)) for page, _ in pages])
    return grow_tree(rows, np.array([int(x) for _, labels in pages for x in labels]))


def _is_text(tree: tuple | bool, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if row[feature] <= threshold else high
    return tree


def main_text(page: str | None, tree: tuple | bool) -> str:
    """The blocks that the tree keeps, joined by line breaks."""
    blocks = text_blocks(page)
    return "\n".join(b.text for b, row in zip(blocks, block_features(blocks), strict=True) if _is_text(tree, row))


def extract_text(pages: DataFrame, pages_labelled: list[tuple[str, str]] = LABELLED_PAGES) -> DataFrame:
    """The main text of every page: page_id, url, text and its length n_chars.

    Menus, headers, footers, sidebars, notices, adverts, forms, reader comments,
    scripts and styles are left out. A null or empty page, and one without main
    text, has an empty text. Every row is handled on its own, so repeated rows
    stay, and an empty table gives an empty result.
    """
    tree = trained_tree(pages_labelled)
    kind = pages.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")
