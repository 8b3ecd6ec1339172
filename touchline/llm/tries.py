"""Compressed tries of whole texts that know which document had each text first."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Document(NamedTuple):
    doc_id: int
    part: str
    fails: int


class _Node:
    __slots__ = ("children", "first", "label")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, _Node] = {}
        # The documents with the smallest id among those whose text ends here.
        self.first: list[Document] = []


def _common(label: bytes, text: bytes, at: int) -> int:
    """The length of what ``label`` and the rest of ``text`` from ``at`` have in common."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A radix trie over bytes. Shared beginnings are stored once, equal texts end in one node."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.size = 0

    def _terminal(self, text: bytes) -> _Node:
        node, at = self._root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.size += len(text) - at + 200
            elif not text.startswith(child.label, at):
                common = _common(child.label, text, at)
                upper = node.children[text[at]] = _Node(child.label[:common])
                child.label = child.label[common:]
                upper.children[child.label[0]] = child
                child = upper
            at += len(child.label)
            node = child
        return node

    def insert(self, text: bytes, document: Document) -> list[Document]:
        """Add a document and return those now known to repeat one with a smaller id."""
        node = self._terminal(text)
        if not node.first or document.doc_id == node.first[0].doc_id:
            node.first.append(document)
            return []
        if document.doc_id > node.first[0].doc_id:
            return [document]
        later, node.first = node.first, [document]
        return later

    def texts(self) -> Iterator[tuple[bytes, list[Document]]]:
        """Every text with the documents that have it first."""
        waiting = [(b"", self._root)]
        while waiting:
            before, node = waiting.pop()
            text = before + node.label
            if node.first:
                yield text, node.first
            waiting += [(text, child) for child in node.children.values()]

    def firsts(self) -> Iterator[Document]:
        """The documents that no other with the same text comes before."""
        waiting = [self._root]
        while waiting:
            node = waiting.pop()
            yield from node.first
            waiting += node.children.values()
