"""Packing token sequences: a configuration linear program over the length histogram.

A configuration is a multiset of piece lengths that fits one sequence. Which
configurations to use, and how often, depends only on how many pieces have each
length, so the program has one row per length whatever the corpus holds. It is
solved by multiplicative weights: a length's price falls as its pieces are covered,
and a knapsack dynamic program finds the configuration of the highest total price.
The prices and the lengths bound the number of sequences from below; rounds with smaller steps
follow until the solution is close to that bound. Each configuration is used a whole
number of times, so the solution needs no further repair. Spark then numbers the pieces of every length
and looks up the sequence and place of each number.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsignal.llm.rows import numbered, stored

CAPACITY = 2048
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
#: How strongly covered lengths lose value in the knapsack's prices.
LEARNING_RATE = 1.0
#: Share of the best price that a configuration may miss and still be used.
TOLERANCE = 0.01
#: Shares of a length's pieces that one round may use, tried in turn until the plan needs at
#: most ``GAP`` more sequences than the lower bound.
STEPS, GAP = (1.0, 0.1, 0.03), 0.01


class TokenEncoder:
    """Token ids of whole texts under a byte-level BPE file.

    The tokenizer splits a run of white space by what follows it, which needs a slow
    look-ahead. Texts without such runs give the same ids under the plain pattern. Runs too
    long for the look-ahead are left to the slower tokenizer of the file itself.
    """

    RUN, LONG_RUN = re.compile(r"\s\s"), re.compile(r"(?<!\s)\s{50000}")
    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"

    def __init__(self, path: str):
        """``path``: a tokenizer file whose ids follow the order of its merges."""
        self.tokenizer = tokenizer = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        as_byte = {c: b for b, c in byte_characters().items()}
        ranks = {bytes(map(as_byte.__getitem__, token)): i
                 for token, i in tokenizer.get_vocab(with_added_tokens=False).items()
                 if token not in self.special}
        self.plain, self.full = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=self.special)
            for name, pattern in (("plain", self.WORDS + r"|\s+"), ("full", self.WORDS + r"|\s+(?!\S)|\s+")))

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        if len(text) >= 50_000 and self.LONG_RUN.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif any(token in text for token in self.special):
            ids = self.full.encode(text, allowed_special="all", disallowed_special=())
        else:
            ids = (self.full if self.RUN.search(text) else self.plain).encode_ordinary(text)
        return array("I", ids).tobytes()


@cache
def token_encoder(path: str) -> TokenEncoder:
    """One encoder for each worker process."""
    return TokenEncoder(path)


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code points
    from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of whole documents, each closed by ``END_ID``, in pieces that fit a sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and
    ``ids`` (little-endian 32-bit integers). Only longer documents are cut; their first
    piece takes the remainder. A null text is an empty one: its only id is ``END_ID``.
    """
    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = token_encoder(tokenizer_path)
        for part in parts:
            rows, held = [], 0
            for doc_id, ids in zip(part["doc_id"], map(encoder.encode, part["text"].fillna(""))):
                ids += END_ID.to_bytes(4, "little")
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                rows += [(doc_id, i, a, b - a, ids[4 * a:4 * b])
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                held += len(ids)
                if held > 1 << 24:
                    yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInPandas(
        batches, "doc_id long, piece int, start long, length long, ids binary")


def best_fill(price: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack for every room up to ``capacity``: highest total price, last piece taken."""
    value, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    upto = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if n := upto[room]:
            total = price[:n] + value[room - lengths[:n]]
            if total[i := int(total.argmax())] > value[room]:
                value[room], taken[room] = total[i], lengths[i]
    return value, taken


def lower_bound(counts: np.ndarray) -> float:
    """A number of sequences that no packing of ``counts`` can stay below.

    The highest total over dual-feasible functions: weights by length that no full
    sequence exceeds 1 in. They see what sizes alone don't, such as pieces of which only
    two fit together.
    """
    capacity = len(counts) - 1
    lengths, best = np.arange(capacity + 1), 0.0
    for short in range(capacity // 2 + 1):
        size = np.where(lengths > capacity - short, capacity, np.where(lengths < short, 0, lengths))
        best = max(best, float(size @ counts / capacity))
        for k in range(1, 25):
            whole, rest = np.divmod((k + 1) * size, capacity)
            best = max(best, float(np.where(rest == 0, size / capacity, whole / k) @ counts))
    return best


def covering(counts: np.ndarray, step: float) -> tuple[list[tuple[dict[int, int], int]], float]:
    """Configurations that cover ``counts`` exactly, and a lower bound for any number of sequences.

    Each round prices the lengths, solves the knapsack once, and reads from it the best
    configuration around every length that is left. Those within ``TOLERANCE`` of the
    round's best price are used, the longest pieces first, until the share ``step`` of a
    length's pieces is spent. Small steps keep all lengths covered evenly, so that none
    runs out while others still need it beside them.
    """
    capacity = len(counts) - 1
    left, plan, bound = counts.astype(np.int64).copy(), [], 0.0
    while left.any():
        lengths = np.flatnonzero(left)
        covered = 1 - left[lengths] / counts[lengths]
        price = lengths / capacity * np.exp(-LEARNING_RATE * covered)
        value, taken = best_fill(price, lengths, capacity)
        # No sequence is worth more than the best configuration, so all pieces need so many.
        bound = max(bound, float(price @ counts[lengths] / value[capacity]))
        usable = dict(zip(lengths.tolist(), np.minimum(left, np.ceil(counts * step))[lengths].astype(int).tolist()))
        good, before = price + value[capacity - lengths] >= value[capacity] * (1 - TOLERANCE), len(plan)
        for length in lengths[good][::-1].tolist():
            if not usable[length]:
                continue
            found, room = {length: 1}, capacity - length
            while room > 0:
                if piece := int(taken[room]):
                    found[piece] = found.get(piece, 0) + 1
                room -= piece or 1
            times = min(usable[p] // n for p, n in found.items())
            if len(plan) == before:  # the round's first one is cut to what is left, so a round never idles
                found = {p: min(n, int(left[p])) for p, n in found.items()}
                times = max(1, min(usable[p] // n for p, n in found.items()))
            if times:
                for piece, n in found.items():
                    usable[piece] = max(0, usable[piece] - n * times)
                    left[piece] -= n * times
                plan.append((found, times))
    return plan, bound


def configurations(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Configurations (pieces by length) and how often to use each, covering ``counts`` exactly.

    The fewest sequences of all ``STEPS`` tried.
    """
    best, fewest, bound = [], float("inf"), lower_bound(counts)
    for step in STEPS:
        plan, least = covering(counts, step)
        bound, sequences = max(bound, least), sum(times for _, times in plan)
        if sequences < fewest:
            best, fewest = plan, sequences
        if fewest <= (1 + GAP) * bound + 1:
            break
    return best


def slots(plan: list[tuple[dict[int, int], int]]) -> pd.DataFrame:
    """The plan as runs of piece numbers, per length: where each run's sequences begin."""
    rows, sequence, numbered_upto = [], 0, {}
    for found, times in plan:
        offset = 0
        for length, each in found.items():
            first = numbered_upto.get(length, 0)
            rows.append((length, first, each, sequence, offset))
            numbered_upto[length] = first + each * times
            offset += each * length
        sequence += times
    columns = ["length", "first", "each", "sequence", "offset"]
    return pd.DataFrame(rows, columns=columns, dtype="int64").sort_values(["length", "first"])


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces (``doc_id``, ``piece``, ``length``, ...) in sequences of ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset``; a sequence's pieces lie gapless from offset 0.
    ``cut`` should be a stored table, as it is read twice. No pieces give no rows.
    """
    histogram = cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).toPandas()
    counts = np.zeros(capacity + 1, dtype=np.int64)
    counts[histogram["length"].to_numpy(dtype=np.int64)] = histogram["n"]
    runs = {c: v.to_numpy() for c, v in slots(configurations(counts)).items()}
    numbers = int(counts.max()) + 1
    run_keys = runs["length"] * numbers + runs["first"]

    def places(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            length, number = part["length"].to_numpy(), part.pop("number").to_numpy()
            run = np.searchsorted(run_keys, length * numbers + number, side="right") - 1
            turn, place = np.divmod(number - runs["first"][run], runs["each"][run])
            yield part.assign(sequence_id=runs["sequence"][run] + turn,
                              offset=runs["offset"][run] + place * length)

    schema = ", ".join(f"`{n}` {t}" for n, t in cut.dtypes)
    return numbered(cut, ["length"], ["doc_id", "piece"], "number").mapInPandas(
        places, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_path: str, work_dir: str,
                     capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack whole documents; one row per piece, with the CRC-32 of its ids."""
    cut = pieces(docs, tokenizer_path, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(cut, f"{work_dir}/pieces"), capacity)
