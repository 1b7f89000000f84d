"""Split a web page into leaf text blocks and build a structural feature vector for each."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset("""
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup time tt u var wbr
    """.split())
# Elements whose content is not rendered as page text.
INVISIBLE_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)
# Maps each element to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Each comma-separated group is one tag-path feature: tags first, then class, id and role keywords.
PATH_TAGS = """
    article, main, section, div, p, h1, h2, h3 h4 h5 h6, ul ol dl, li dt dd, table, td th,
    blockquote, pre, figure figcaption, nav menu, header, footer, aside, form fieldset,
    button label legend, dialog, address, a, small time
"""
PATH_WORDS = """
    article content entry main post story text body prose,
    nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar skip,
    header masthead topbar top head hdr logo brand,
    footer foot ftr bottom contentinfo copyright legal colophon,
    sidebar side aside widget widgets rail complementary,
    notice cookie cookies consent gdpr alert alertdialog popup modal overlay dialog notification,
    ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner,
    form search login signup subscribe subscription newsletter,
    comment comments reply replies respond responses discussion feedback,
    related recommended popular trending more teaser share sharing social tags,
    byline meta author date
"""
_TAG_GROUPS = PATH_TAGS.split(",")
_WORD_GROUPS = PATH_WORDS.split(",")
_TAG_BITS = {
    tag: 1 << bit for bit, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_WORD_BITS = {
    word: 1 << bit
    for bit, words in enumerate(_WORD_GROUPS, len(_TAG_GROUPS))
    for word in words.split()
}
PATH_BITS = len(_TAG_GROUPS) + len(_WORD_GROUPS)
_LANDMARK_TAGS = "article main nav header footer aside form dialog".split()
_LANDMARK_BITS = sum(
    {*_WORD_BITS.values(), *(_TAG_BITS[tag] for tag in _LANDMARK_TAGS)}
)

NUMERIC_FEATURE_COUNT = 8
VECTOR_SIZE = 3 * PATH_BITS + NUMERIC_FEATURE_COUNT

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Element:
    """An HTML element and the index range of the blocks it contains."""

    tag: str
    depth: int = 0
    path: int = 0
    landmark: int = 0
    is_unseen: bool = False
    outer_box: Element | None = None
    first_block: int = 0
    end_block: int = -1

    @property
    def box(self) -> Element:
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self.outer_box if self.tag in INLINE_TAGS else self


@dataclass
class Block:
    """A run of text containing only inline tags. Paths are bitmasks of tag-path features."""

    text: str
    box: Element
    path: int
    landmark: int
    link_share: float
    levels_closed: int
    levels_opened: int


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but some HTMLParser versions raise on them.
    parser.feed((html or "").replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


def vectorize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Encode each block of a page: tag path, nearest landmark, own tag and numeric features."""
    prose_cumsum = [0.0]
    for block in blocks:
        prose_cumsum.append(prose_cumsum[-1] + len(block.text) * (1 - block.link_share))
    h1_parents = [block.box.outer_box for block in blocks if block.box.tag == "h1"]

    def prose_share(element: Element) -> float:
        return (prose_cumsum[element.end_block] - prose_cumsum[element.first_block]) / (
            prose_cumsum[-1] + 1
        )

    article = max(h1_parents, key=prose_share, default=Element("", end_block=0))
    article_indices = range(len(prose_cumsum))[article.first_block : article.end_block]
    bitmasks, numeric_features = [], []
    for index, block in enumerate(blocks):
        parent = block.box.outer_box or block.box
        bitmasks.append((block.path, block.landmark, _TAG_BITS.get(block.box.tag, 0)))
        numeric_features.append(
            (
                min(len(block.text).bit_length(), 11) / 6,
                block.link_share,
                block.text[-1] in ".!?…。",
                min(block.levels_closed, 4) / 2,
                min(block.levels_opened, 4) / 2,
                prose_share(parent),
                prose_share(parent.outer_box or parent),
                index in article_indices,
            )
        )
    bits = np.array(bitmasks, np.int64)[:, :, None] >> np.arange(PATH_BITS) & 1
    return np.hstack(
        [bits.reshape(len(blocks), -1), numeric_features], dtype=np.float32
    )


class _BlockParser(HTMLParser):
    """HTML parser that tracks open elements and tolerates missing or unmatched end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [Element("")]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[tuple[str, Element]] = []
        self._last_depth = self._shallowest = 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS:
            while (
                box := self._open[-1].box
            ).tag == "p" or tag in IMPLICITLY_CLOSED_BY.get(box.tag, ()):
                self._close_from(box.depth)
            if not self._open[-1].is_unseen:
                self.end_block()
        if tag in VOID_TAGS:
            return
        parent = self._open[-1]
        bits = _TAG_BITS.get(tag, 0)
        is_hidden = parent.is_unseen or tag in INVISIBLE_TAGS
        # Skip attributes on root elements: they describe the whole page, not a section of it.
        for name, value in attributes if tag not in ("html", "body") else ():
            if name in ("class", "id", "role"):
                for word in _NAME_WORDS.findall(value or ""):
                    bits |= _WORD_BITS.get(word.lower(), 0)
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                is_hidden = True
        landmark = bits & _LANDMARK_BITS or parent.landmark
        depth = len(self._open)
        self._depths[tag].append(depth)
        self._open.append(
            Element(
                tag,
                depth,
                parent.path | bits,
                landmark,
                is_hidden,
                parent.box,
                len(self.blocks),
            )
        )

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if depths and (tag not in INLINE_TAGS or depths[-1] > self._open[-1].box.depth):
            self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append((data, self._open[-1]))

    def end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        raw = "".join([data for data, _ in fragments])
        path, landmark, link_chars = -1, -1, 0
        for data, element in fragments:
            if data.strip():
                path = path & element.path
                landmark = landmark & element.landmark
                link_chars += len(data) * bool(element.path & _TAG_BITS["a"])
        if text := " ".join(raw.split()):
            box = fragments[0][1].box
            levels = self._last_depth - self._shallowest, box.depth - self._shallowest
            landmark = landmark or box.landmark
            self.blocks.append(
                Block(text, box, path, landmark, link_chars / len(raw), *levels)
            )
            self._last_depth = self._shallowest = box.depth

    def _close_from(self, depth: int) -> None:
        outermost = self._open[depth]
        if outermost.tag not in INLINE_TAGS and not outermost.is_unseen:
            self.end_block()
            self._shallowest = min(self._shallowest, depth - 1)
        while len(self._open) > depth:
            element = self._open.pop()
            element.end_block = len(self.blocks)
            self._depths[element.tag].pop()
