"""Wrapper induction: infer union-free regular expressions over page structure by alignment.

A host's *wrapper* is initialized from its first page and generalized by aligning each further token
stream with it (based on Crescenzi, Mecca and Merialdo, "RoadRunner", 2001). A tag present on only one
side becomes optional. When a stream returns to an earlier tag, the span from that tag on becomes a
repeated group. Text is recorded in its element's slot, which tracks the texts that pages share.

Sibling labels are therefore unique, so each stream has exactly one alignment, found in a single pass
regardless of the length of repeats and mismatches. Traversals are iterative, so depth is unlimited.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, groupby, pairwise

ROOT_LABEL = "page"

# A text is a template constant if it appears in at least this fraction of the pages that fill its
# slot, and in at least this many pages (or in both pages of a host that has only two).
MIN_CONSTANT_FRACTION = 2 / 3
MIN_CONSTANT_PAGES = 3

# A text block, represented as (digest, number of non-link characters).
Text = tuple[int, int]


@dataclass(slots=True)
class TextSlot:
    """Statistics on the text directly inside an element, aggregated over the ``pages`` with text there."""

    pages: int = 0
    plain_chars: int = 0
    link_chars: int = 0
    texts: Counter[Text] = field(default_factory=Counter)

    def add(self, other: TextSlot) -> None:
        self.pages += other.pages
        self.plain_chars += other.plain_chars
        self.link_chars += other.link_chars
        self.texts.update(other.texts)


@dataclass(slots=True, eq=False, repr=False)
class WrapperElement:
    """A wrapper tree node. If ``grouped``, it is in the same repeated group as its previous sibling."""

    label: str
    optional: bool = False
    repeated: bool = False
    grouped: bool = False
    slot: TextSlot = field(default_factory=TextSlot)
    children: dict[str, WrapperElement] = field(default_factory=dict)
    _matched: set[tuple[str, ...]] = field(default_factory=set)

    def groups(self) -> list[list[WrapperElement]]:
        groups = []
        for child in self.children.values():
            if not child.grouped:
                groups.append([])
            groups[-1].append(child)
        return groups

    def stream(self) -> tuple[str, ...]:
        """Return the child labels, with each repeated group emitted twice."""
        return tuple(
            child.label
            for group in self.groups()
            for child in group * min(2, len(group))
        )

    def align(self, stream: tuple[str, ...]) -> None:
        """Generalize the children so that they also match the labels in ``stream``."""
        if stream in self._matched:
            return
        streams = [self.stream(), stream] if self._matched else [stream]
        self._matched.add(stream)
        self._insert_missing(stream)
        nodes = list(self.children.values())
        label_to_index = {label: i for i, label in enumerate(self.children)}
        index_sequences = [
            [label_to_index[label] for label in labels] for labels in streams
        ]

        loop_deltas = [0] * (len(nodes) + 1)
        for current, following in (
            pair for sequence in index_sequences for pair in pairwise(sequence)
        ):
            nodes[current].repeated |= following == current
            if following < current:
                loop_deltas[following + 1] += 1
                loop_deltas[current + 1] -= 1
        group_ids = []
        for node, open_loops in zip(nodes, accumulate(loop_deltas), strict=False):
            node.grouped = open_loops > 0
            group_ids.append(group_ids[-1] if node.grouped else len(group_ids))

        for sequence in index_sequences:
            path = [i for i, _ in groupby(sequence)]
            visits = Counter(path)
            back_edges = Counter(group_ids[a] for a, b in pairwise(path) if b < a)
            for i, node in enumerate(nodes):
                node.optional |= visits[i] <= back_edges[group_ids[i]]

    def _insert_missing(self, stream: Sequence[str]) -> None:
        """Insert each new label after the last known label that precedes it in the stream."""
        insertions, last_known = defaultdict(list), None
        for label in dict.fromkeys(stream):
            if label in self.children:
                last_known = label
            else:
                insertions[last_known].append(WrapperElement(label))
        nodes = [
            node
            for label, child in self.children.items()
            for node in (child, *insertions[label])
        ]
        self.children = {node.label: node for node in insertions[None] + nodes}


@dataclass(eq=False)
class Wrapper:
    """An expression inferred from ``pages`` pages. Each page is given as its elements in order, root first."""

    pages: int = 0
    root: WrapperElement = field(default_factory=lambda: WrapperElement(ROOT_LABEL))

    def add_page(
        self,
        labels: Sequence[str],
        parents: Sequence[int],
        blocks: Iterable[Sequence[int]],
    ) -> None:
        """Align a page with the wrapper. Each block is ``(element_index, digest, plain_chars, link_chars)``."""
        streams, nodes = [[] for _ in labels], []
        for label, parent in zip(labels[1:], parents[1:], strict=True):
            streams[parent].append(label)
        for label, parent, stream in zip(labels, parents, streams, strict=True):
            nodes.append(nodes[parent].children[label] if nodes else self.root)
            nodes[-1].align(tuple(stream))
        texts_by_node = defaultdict(set)
        for element_index, digest, plain_chars, link_chars in blocks:
            node = nodes[element_index]
            node.slot.plain_chars += plain_chars
            node.slot.link_chars += link_chars
            texts_by_node[node].add((digest, plain_chars))
        for node, texts in texts_by_node.items():
            node.slot.pages += 1
            node.slot.texts.update(texts)
        self.pages += 1

    def add(self, other: Wrapper) -> None:
        """Merge in a wrapper inferred from other pages."""
        stack = [(self.root, other.root)]
        while stack:
            node, other_node = stack.pop()
            node.optional |= other_node.optional
            node.repeated |= other_node.repeated
            node.slot.add(other_node.slot)
            node.align(other_node.stream())
            stack += [
                (node.children[label], child)
                for label, child in other_node.children.items()
            ]
        self.pages += other.pages

    def terms_of(
        self, labels: Sequence[str], parents: Sequence[int]
    ) -> list[WrapperElement]:
        """Return the node matching each element by label, falling back to its tag, then to an empty node."""
        nodes = [self.root]
        for label, parent in zip(labels[1:], parents[1:], strict=True):
            children = nodes[parent].children
            nodes.append(
                children.get(label)
                or children.get(get_tag_name(label))
                or WrapperElement(label)
            )
        return nodes

    def constants(self, slot: TextSlot) -> dict[Text, int]:
        """Return the template constants in ``slot`` with their page counts."""
        min_pages = max(
            MIN_CONSTANT_FRACTION * slot.pages, min(MIN_CONSTANT_PAGES, self.pages), 2
        )
        return {text: pages for text, pages in slot.texts.items() if pages >= min_pages}

    def to_bytes(self) -> bytes:
        """Serialize to compressed JSON, dropping texts below half of ``MIN_CONSTANT_FRACTION``."""
        rows, stack = [], [(0, self.root)]
        while stack:
            parent, node = stack.pop()
            stack += [(len(rows), child) for child in reversed(node.children.values())]
            slot, min_pages = node.slot, MIN_CONSTANT_FRACTION / 2 * node.slot.pages
            texts = sorted(
                (*text, pages)
                for text, pages in slot.texts.items()
                if pages >= min_pages
            )
            attrs = node.label, node.optional, node.repeated, node.grouped
            rows.append(
                (parent, attrs, (slot.pages, slot.plain_chars, slot.link_chars), texts)
            )
        return zlib.compress(json.dumps([self.pages, rows]).encode())

    @classmethod
    def from_bytes(cls, content: bytes) -> Wrapper:
        (pages, rows), nodes = json.loads(zlib.decompress(content)), []
        for parent, attrs, totals, texts in rows:
            node = WrapperElement(
                *attrs,
                TextSlot(
                    *totals, Counter({tuple(text): count for *text, count in texts})
                ),
            )
            if nodes:
                nodes[parent].children[node.label] = node
            nodes.append(node)
        for node in nodes:
            node._matched.add(node.stream())
        return cls(pages, nodes[0])

    def __str__(self) -> str:
        parts, stack = [], [self.root]
        while stack:
            if isinstance(node := stack.pop(), str):
                parts.append(node)
                continue
            constant_chars = sum(
                chars * pages for (_, chars), pages in self.constants(node.slot).items()
            )
            text = (
                ""
                if not node.slot.pages
                else "#constant" if constant_chars == node.slot.plain_chars else "#text"
            )
            quantifier = (("", ")+"), (")?", ")*"))[node.optional][node.repeated]
            inner = [
                item
                for group in node.groups()
                for item in (["(", *group, ")+"] if group[1:] else group)
            ]
            stack += reversed(
                [
                    f"{'(' * bool(quantifier)}<{node.label}>{text}",
                    *inner,
                    f"</>{quantifier}",
                ]
            )
        return "".join(parts)


def get_tag_name(label: str) -> str:
    return label.partition(" ")[0]
