"""Greedy word-piece counts without building the pieces.

A greedy tokenizer takes the longest vocabulary entry at each place, which may look at
the same characters again and again. The automaton here reads each byte once. It is the
vocabulary's trie with failure links: where no entry goes on, the link leads to the node
for what remains after the pieces that are then certain, and carries their number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from barsignal.llm.packing import byte_characters

#: Words whose counts a worker remembers.
KNOWN_WORDS = 1_000_000


class Automaton(dict):
    """Maps a word to its number of pieces; counts of words met before are kept."""

    def __init__(self, vocabulary: Iterable[bytes]):
        """``vocabulary`` must hold every single byte, so that any text has pieces."""
        super().__init__()
        self.next: list[dict[int, int]] = [{}]
        entry = [False]
        for token in vocabulary:
            node = 0
            for byte in token:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    entry.append(False)
                node = self.next[node][byte]
            entry[node] = True
        self.link, self.popped = [0] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:  # by length, so that the links of shorter strings are known
            below = []
            for parent in level:
                for byte, node in self.next[parent].items():
                    if entry[node]:
                        self.popped[node] = 1
                    else:
                        self.link[node], self.popped[node] = self._follow(parent, byte)
                    below.append(node)
            level = below

    def _follow(self, node: int, byte: int) -> tuple[int, int]:
        """Where a byte that doesn't go on from ``node`` leads, and the pieces it completes."""
        pieces = self.popped[node]
        node = self.link[node]
        while byte not in self.next[node]:
            pieces += self.popped[node]
            node = self.link[node]
        return self.next[node][byte], pieces

    def count(self, text: bytes) -> int:
        node = pieces = 0
        for byte in text:
            if (to := self.next[node].get(byte)) is None:
                to, more = self._follow(node, byte)
                pieces += more
            node = to
        while node:
            pieces += self.popped[node]
            node = self.link[node]
        return pieces

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        found = self[word] = self.count(b" " + word.encode("utf-8", "surrogatepass"))
        return found


@cache
def automaton(path: str) -> Automaton:
    """The automaton of a byte-level tokenizer file, one for each worker process."""
    as_byte = {c: b for b, c in byte_characters().items()}
    tokens = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
    return Automaton(bytes(map(as_byte.__getitem__, t)) for t in tokens if all(c in as_byte for c in t))


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` (greedy word pieces) of every document.

    Words are separated by single spaces and carry the space before them, as the
    vocabulary expects; other white space is part of a word. The first word of a text has no
    space. Null and empty texts have no words and no tokens.
    """
    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = automaton(tokenizer_path)
        for part in parts:
            rows = []
            for text in part["text"]:
                first, *words = (text or "").split(" ")
                n = pieces.count(first.encode("utf-8", "surrogatepass")) + sum(map(pieces.__getitem__, words))
                rows.append((len(words) + 1 if text else 0, n))
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"]).assign(doc_id=part["doc_id"].to_numpy())

    return docs.select("doc_id", "text").mapInPandas(batches, "doc_id long, n_words long, n_tokens long")
