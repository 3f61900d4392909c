"""Fault-tolerant HTML parsing into a well-nested tree of block elements and their text."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from enum import Enum, auto
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from modelyard.llm.wrappers import ROOT_LABEL

# HTML tags grouped by how they are parsed: inline, void (no content) and implicit structural tags.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr output "
    "picture q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr input link meta param source track".split()
)
FRAME_TAGS = frozenset("html head body tbody thead tfoot".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}
# Keywords that commonly identify ads and other injected content, including inline elements.
AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo share sponsor sponsored".split()
)
# Tags and id/class/role keywords that commonly identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select svg template".split()
)
BOILERPLATE_KEYWORDS = AD_KEYWORDS.union(
    "banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup related replies reply sidebar signup social subscribe toolbar topbar "
    "widget".split()
)
# Neutral keywords that only describe an element's shape, position or owner, e.g. "slot" in "ad-slot".
LAYOUT_KEYWORDS = frozenset(
    "area article articles bar block body bottom box btn button buttons col column container content "
    "entry form global inline inner item items left link links list main page panel post posts primary "
    "reader right section site slot stories text thread top unit user wrap wrapper".split()
)
ARTICLE_NAMES = frozenset(["article", "article-body"])
HIDDEN = "hidden"

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        | [!?][^>]*+>?
        | /[^<>]*+>
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAMING_ATTRIBUTES = ("id", "class", "role", "itemprop")
# Names such as "has-sidebar" and "category-social" describe an element's context or topic, not its role.
_MODIFIER_PREFIX = re.compile(r"(?:category|has|no|tag|topic|with|without)-")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_WORD_CHARACTER = re.compile(r"\w")


class ElementHint(Enum):
    """Content classification hint derived from an element's tag or names.

    Boilerplate signals, strongest first: a boilerplate tag (``FURNITURE``), a full name match such as
    "ad-slot" (``NAMED``), a trailing keyword such as "closing-comments" (``HEADED``), and a keyword
    elsewhere in the name such as "share-price" (``HINTED``), which is very weak evidence.
    """

    FURNITURE = auto()
    NAMED = auto()
    HEADED = auto()
    HINTED = auto()
    ARTICLE = auto()
    MAIN = auto()


class Block(NamedTuple):
    """Unescaped, whitespace-normalized text that is a direct child of an element."""

    element: int
    text: str
    link_chars: int


class Page(NamedTuple):
    """A page's text-bearing elements and text blocks, in document order. Element 0 is the root."""

    labels: list[str]
    marks: list[ElementHint | None]
    parents: list[int]
    blocks: list[Block]

    def digested_blocks(self) -> list[tuple[int, int, int, int]]:
        """Return each block's element index, text hash, and non-link and link character counts."""
        return [
            (
                element,
                xxh3_64_intdigest(text.encode()),
                len(text) - link_chars,
                link_chars,
            )
            for element, text, link_chars in self.blocks
        ]


def read_page(source: str) -> Page:
    parser = _PageParser()
    parts = _MARKUP.split(source)
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add_text(text)
        if tag:
            parser.add_tag(tag.lower(), attributes, bool(slash))
    parser.add_text(parts[-1])
    return parser.finish()


@lru_cache(maxsize=4096)
def _extract_names(attributes: str) -> tuple[str, ...]:
    """Return an element's normalized identifying names, stripping digits since they vary across pages."""
    names = set()
    for attribute, value in _ATTRIBUTE.findall(attributes):
        if attribute.lower() in _NAMING_ATTRIBUTES:
            raw_names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower().split()
            names.update("-".join(re.findall("[a-z]+", name)) for name in raw_names)
        elif attribute.lower() == HIDDEN or re.search(r"display\s*:\s*none", value):
            names.add(HIDDEN)
    return tuple(
        sorted(name for name in names if name and not _MODIFIER_PREFIX.match(name))
    )


@lru_cache(maxsize=4096)
def _classify_names(
    names: tuple[str, ...], telling_words: frozenset[str]
) -> ElementHint | None:
    """Return the strongest boilerplate hint among ``names``, or None if there is no match."""
    hints = [ElementHint.NAMED] if HIDDEN in names else []
    for name in names:
        matches = [
            word in telling_words
            for word in name.split("-")
            if word not in LAYOUT_KEYWORDS
        ]
        if any(matches):
            hints.append(
                ElementHint.NAMED
                if all(matches)
                else ElementHint.HEADED if matches[-1] else ElementHint.HINTED
            )
    return min(hints, key=lambda hint: hint.value, default=None)


@lru_cache(maxsize=4096)
def _label_and_hint(tag: str, attributes: str) -> tuple[str, ElementHint | None]:
    names = _extract_names(attributes)
    # Skip keyword matching for headings, whose id is usually just a slug of their text, e.g. "comments".
    name_hint = _classify_names(
        names, frozenset() if tag in HEADINGS else BOILERPLATE_KEYWORDS
    )
    if tag in BOILERPLATE_TAGS:
        hint = ElementHint.FURNITURE
    elif tag == "form" or name_hint is ElementHint.NAMED:
        hint = ElementHint.NAMED
    elif ARTICLE_NAMES.intersection([tag, *names]):
        hint = ElementHint.ARTICLE
    else:
        hint = ElementHint.MAIN if "main" in (tag, *names) else name_hint
    return " ".join([tag, *names]), hint


class _PageParser:
    def __init__(self):
        self.page = Page([ROOT_LABEL], [None], [0], [])
        # Stack of open (tag, attributes) pairs, and the element indices of those that already contain text.
        self.open, self.numbers = [("", "")], [0]
        self.open_tags: dict[str, int] = defaultdict(int)
        self.texts: list[str] = []
        self.link_chars = 0
        self.in_link = self.has_plain_word = False
        self.open_insert: list[str] = []

    def add_text(self, text: str) -> None:
        if self.open_insert:
            return
        if "&" in text:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self.texts.append(text)
        if self.in_link:
            self.link_chars += len(" ".join(text.split()))
        elif _WORD_CHARACTER.search(text):
            self.has_plain_word = True

    def add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in INLINE_TAGS:
            if tag == "a":
                self.in_link = not is_end_tag and "href" in attributes.lower()
            if attributes or self.open_insert:
                self._follow_insert(tag, attributes, is_end_tag)
        elif tag in VOID_TAGS or tag in FRAME_TAGS or attributes.endswith("/"):
            self.texts.append(" ")
        else:
            self.open_insert.clear()
            if self.texts:
                self._end_block()
            if is_end_tag:
                self._end(tag)
            else:
                self._start(tag, attributes)

    def finish(self) -> Page:
        self._end_block()
        return self.page

    def _follow_insert(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        """Track inline ads and hidden elements, whose text is skipped until their end tag or the block ends."""
        if tag in ("img", "wbr") or attributes.endswith("/"):
            return
        if not self.open_insert:
            if (
                not is_end_tag
                and _classify_names(_extract_names(attributes), AD_KEYWORDS)
                is ElementHint.NAMED
            ):
                self.open_insert.append(tag)
        elif tag == self.open_insert[0]:
            if is_end_tag:
                self.open_insert.pop()
            else:
                self.open_insert.append(tag)

    def _start(self, tag: str, attributes: str) -> None:
        while self.open[-1][0] == "p" or self.open[-1][0] in IMPLIED_ENDS.get(tag, ()):
            self._close()
        self.open.append((tag, attributes))
        self.open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if open_count := self.open_tags[tag]:
            while self.open_tags[tag] == open_count:
                self._close()

    def _close(self) -> None:
        tag, _ = self.open.pop()
        self.open_tags[tag] -= 1
        del self.numbers[len(self.open) :]

    def _end_block(self) -> None:
        if text := " ".join("".join(self.texts).split()):
            labels, hints, parents, blocks = self.page
            for element in self.open[len(self.numbers) :]:
                label, hint = _label_and_hint(*element)
                parents.append(self.numbers[-1])
                self.numbers.append(len(labels))
                labels.append(label)
                hints.append(hint)
            # Count the separators between menu links as link text.
            is_link_only = self.link_chars and not self.has_plain_word
            blocks.append(
                Block(
                    self.numbers[-1],
                    text,
                    len(text) if is_link_only else self.link_chars,
                )
            )
        self.texts, self.link_chars, self.has_plain_word = [], 0, False
