"""Main content extraction from a page, using its wrapper (the page template learned for its host).

The wrapper records which texts are constant, which slots contain links, and how much variable prose
each slot has on the host's average page. The article is the smallest region containing most of that
prose, minus constant text and links. Plain paragraphs and headings are kept regardless of their slot
statistics only inside an explicitly marked article. Tags and element names are used to exclude
boilerplate that also varies between pages, such as comments.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from modelyard.llm.markup import HEADINGS, ElementHint, Page
from modelyard.llm.wrappers import Wrapper, get_tag_name

PROSE_TAGS = HEADINGS | {
    "blockquote",
    "caption",
    "dd",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
    "td",
    "th",
}
# These tags have no semantics when unnamed, so repeated siblings are not necessarily related content.
LAYOUT_TAGS = ("div", "table", "td", "tr")

# Fraction of the enclosing element's prose needed for a marked article to be accepted
# (MARKED_FRACTION), or for an unmarked element to be treated as the article (DOMINANT_FRACTION).
MARKED_FRACTION = 0.2
DOMINANT_FRACTION = 0.7
WRAPPING_FRACTION = 0.9
MAX_LINK_DENSITY = 0.8

_LANDMARKS = (ElementHint.ARTICLE, ElementHint.MAIN)


def extract_article_blocks(page: Page, wrapper: Wrapper) -> list[str]:
    """Return the text of each article block, in document order."""
    return _AlignedPage(page, wrapper).article()


class _AlignedPage:
    """A page aligned with its wrapper, with features stored in per-element and per-block lists."""

    def __init__(self, page: Page, wrapper: Wrapper):
        self.page = page
        self.terms = wrapper.terms_of(page.labels, page.parents)
        self.children: list[list[int]] = [[] for _ in page.labels]
        for element, parent in enumerate(page.parents[1:], 1):
            self.children[parent].append(element)
        self.in_article = self._inherited(
            hint is ElementHint.ARTICLE for hint in page.marks
        )
        self._weigh_blocks(wrapper)
        self._rule_out_furniture()

    def article(self) -> list[str]:
        regions = set(self._regions())
        if not any(
            self.in_article[region] or self.titles[region] for region in regions
        ):
            regions.update(
                i
                for i in range(min(regions))
                if get_tag_name(self.page.labels[i]) == "h1"
            )
        in_region = self._inherited(
            element in regions for element in range(len(self.terms))
        )
        content_blocks = [
            block
            for block, is_template in zip(
                self.page.blocks, self.is_template, strict=True
            )
            if in_region[block.element] and not self.dropped[block.element]
            if not is_template or self._is_article_prose(block.element)
        ]
        # A link-heavy block that shares a slot with prose is navigation unless it lies between prose blocks.
        prose_indices = [
            i
            for i, (element, text, link_chars) in enumerate(content_blocks)
            if self.in_article[element]
            or not _exceeds_link_density(len(text) - link_chars, link_chars)
        ]
        return (
            [
                block.text
                for block in content_blocks[prose_indices[0] : prose_indices[-1] + 1]
            ]
            if prose_indices
            else []
        )

    def _weigh_blocks(self, wrapper: Wrapper) -> None:
        """Weight each slot by its mean variable prose per page, split among this page's blocks by length."""
        blocks = self.page.digested_blocks()
        terms = self.terms
        constants = {term: wrapper.constants(term.slot) for term in set(terms)}
        prose, chars, self.own_weight = ([0] * len(terms) for _ in range(3))
        prose_by_term = Counter()
        for element, digest, plain_chars, link_chars in blocks:
            term = terms[element]
            chars[element] += plain_chars + link_chars
            if n_pages := constants[term].get((digest, plain_chars)):
                self.own_weight[element] += plain_chars / n_pages
            else:
                prose[element] += plain_chars
                prose_by_term[term] += plain_chars
        scale = {}
        for term, page_prose in (+prose_by_term).items():
            constant_chars = sum(
                plain_chars * n_pages
                for (_, plain_chars), n_pages in constants[term].items()
            )
            scale[term] = (
                (term.slot.plain_chars - constant_chars + page_prose)
                / (term.slot.pages + 1)
                / page_prose
            )
        for element, term in enumerate(terms):
            self.own_weight[element] += prose[element] * scale.get(term, 0)
        self.prose, self.chars = self._totals(prose), self._totals(chars)

        def is_link_block(element: int, plain_chars: int, link_chars: int) -> bool:
            slot = terms[element].slot
            surrounding_prose = self.prose[self.page.parents[element]] - plain_chars
            is_link_slot = _exceeds_link_density(
                slot.plain_chars + plain_chars, slot.link_chars + link_chars
            )
            return _exceeds_link_density(plain_chars, link_chars) and (
                is_link_slot or not surrounding_prose
            )

        self.is_template = [
            (digest, plain_chars) in constants[terms[element]]
            or (link_chars and is_link_block(element, plain_chars, link_chars))
            for element, digest, plain_chars, link_chars in blocks
        ]

    def _rule_out_furniture(self) -> None:
        """Flag boilerplate as ``dropped`` and compute the remaining ``weight`` used to locate the article."""
        hints, labels = self.page.marks, self.page.labels
        boilerplate = self._inherited(hint is ElementHint.FURNITURE for hint in hints)
        self.titles = self._totals(
            get_tag_name(label) == "h1" and not excluded
            for label, excluded in zip(labels, boilerplate)
        )
        self.landmarks = self._totals(
            hint in _LANDMARKS and not excluded
            for hint, excluded in zip(hints, boilerplate)
        )
        self.weight = self._totals(self.own_weight)
        dropped = boilerplate
        zero_weight = [False] * len(hints)
        for element, hint in enumerate(hints):
            if hint in (
                ElementHint.NAMED,
                ElementHint.HEADED,
                ElementHint.HINTED,
            ) and not self._wraps_article(element):
                is_prose = 2 * self.prose[element] > self.chars[element]
                is_strong_hint = hint is ElementHint.NAMED or (
                    hint is ElementHint.HEADED and not self.in_article[element]
                )
                dropped[element] |= is_strong_hint or not is_prose
                zero_weight[element] = not self.in_article[element]
        self.dropped = self._inherited(dropped)
        ignored = self._inherited(map(max, dropped, zero_weight))
        self.weight = self._totals(
            0 if excluded else weight
            for weight, excluded in zip(self.own_weight, ignored)
        )

    def _wraps_article(self, element: int) -> bool:
        """Return whether suspected boilerplate, such as a page-wide form, contains the title or article."""
        weight_fraction = self.weight[element] / (self.weight[0] or 1)
        has_all_landmarks = self.landmarks[element] == self.landmarks[0]
        if self.titles[element]:
            return weight_fraction > 0.5 or (
                has_all_landmarks and self.landmarks[0] > 0
            )
        if self.landmarks[0]:
            return (
                has_all_landmarks
                and weight_fraction > 0.5
                and (self.landmarks[0] == 1 or not self.titles[0])
            )
        return (
            not self.titles[0]
            and len(self.children[element]) > 1
            and weight_fraction > WRAPPING_FRACTION
        )

    def _regions(self) -> Iterable[int]:
        """Yield the smallest elements that together contain the whole article."""
        stack = [0]
        while stack:
            if subregions := self._narrower(element := stack.pop()):
                stack += subregions
            else:
                yield element

    def _narrower(self, element: int) -> list[int]:
        weight, labels = self.weight, self.page.labels
        children = [
            child for child in self.children[element] if not self.dropped[child]
        ]
        min_weight = MARKED_FRACTION * weight[element]
        if self.page.marks[element] is ElementHint.ARTICLE:
            landmarks = self._marked_within(element, min_weight)
            return (
                landmarks
                if weight[element] - sum(weight[landmark] for landmark in landmarks)
                < min_weight
                else []
            )
        direct_weight = self.own_weight[element]
        direct_weight += sum(
            self.own_weight[child]
            for child in children
            if get_tag_name(labels[child]) in PROSE_TAGS
        )
        if len(children) == 1 and not direct_weight:
            return children
        if (landmarks := self._marked_within(element, min_weight)) and (
            element == 0 or direct_weight < min_weight
        ):
            return landmarks
        if any(
            self.prose[child] and labels[child] in PROSE_TAGS - {"h1", "td"}
            for child in children
        ):
            return []
        top_child = max(children, key=weight.__getitem__, default=None)
        if (
            top_child is None
            or weight[top_child] <= DOMINANT_FRACTION * weight[element]
        ):
            return []
        is_repeated_item = (
            self.terms[top_child].repeated and labels[top_child] not in LAYOUT_TAGS
        )
        is_paragraph = (
            get_tag_name(labels[top_child]) in PROSE_TAGS
            and not self.children[top_child]
        )
        return [] if is_repeated_item or is_paragraph else [top_child]

    def _marked_within(self, element: int, min_weight: float) -> list[int]:
        landmarks = []
        stack = list(self.children[element])
        while stack:
            descendant = stack.pop()
            if (
                self.landmarks[descendant]
                and not self.dropped[descendant]
                and self.weight[descendant] >= min_weight
            ):
                if self.page.marks[descendant] in _LANDMARKS:
                    landmarks.append(descendant)
                else:
                    stack += self.children[descendant]
        return landmarks

    def _is_article_prose(self, element: int) -> bool:
        label = self.page.labels[element]
        hint = self.page.marks[element]
        is_prose = (
            label in PROSE_TAGS
            or get_tag_name(label) in HEADINGS
            or hint is ElementHint.ARTICLE
        )
        return is_prose and self.in_article[element]

    def _totals(self, values: Iterable[float]) -> list[float]:
        """Return the sum of ``values`` over each element's subtree."""
        totals, parents = list(values), self.page.parents
        for element in range(len(totals) - 1, 0, -1):
            totals[parents[element]] += totals[element]
        return totals

    def _inherited(self, flags: Iterable[bool]) -> list[bool]:
        """Return, for each element, whether it or any of its ancestors is flagged."""
        inherited = list(flags)
        for element, parent in enumerate(self.page.parents):
            inherited[element] = inherited[element] or inherited[parent]
        return inherited


def _exceeds_link_density(plain_chars: int, link_chars: int) -> bool:
    return link_chars > MAX_LINK_DENSITY * (plain_chars + link_chars)
