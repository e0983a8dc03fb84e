"""Document fingerprints from spot signatures.

A signature is a common word and the chain of content words that follow it. Such chains
sit all over running text but hardly in menus and boilerplate, and an edit changes only
those that it touches. A fingerprint is the set of a text's signatures; fingerprints are
compared by their Jaccard similarity, one by one or all with all.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.llm.rows import shuffle_partitions, stored

WORD = re.compile(r"[^\W_]+")
CHAIN_WORDS = 3
#: Common words of English, German, French and Spanish that start a chain.
ANCHORS = """a an and are be by for from in is of on or that the this to was with
der die das den ein eine ist mit und von zu
le la les des du en est et pour que un une
el los las del es por una y""".split()
#: After so many words without an anchor, one word in four (by its hash) serves as one.
ANCHOR_GAP = 12
FEW_CHAINS = 4
#: Texts whose signature sets are at least so similar count as near copies.
NEAR_COPY = 0.8

_ANCHOR_CODES = np.array(sorted(crc32(w.encode()) for w in ANCHORS), dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def signatures(text: str | None) -> np.ndarray:
    """The sorted, distinct 32-bit signatures of a text.

    In a text with fewer than ``FEW_CHAINS`` chains, single words are signatures too. A text
    without words has the signature 0.
    """
    words = WORD.findall((text or "").lower())
    codes = np.fromiter((crc32(w.encode()) for w in words), np.uint64, len(words))
    at = np.arange(len(codes))
    common = _ANCHOR_CODES[np.searchsorted(_ANCHOR_CODES, codes).clip(max=len(_ANCHOR_CODES) - 1)] == codes
    last = np.maximum.accumulate(np.where(common, at, -1)) if len(codes) else at
    anchors = np.flatnonzero(common | ((at - last > ANCHOR_GAP) & (codes % np.uint64(4) == 0)))
    content = np.flatnonzero(~common)
    first = np.searchsorted(content, anchors, side="right")
    whole = first + CHAIN_WORDS <= len(content)
    chain, first = codes[anchors[whole]], first[whole]
    for i in range(CHAIN_WORDS):
        chain = (chain ^ codes[content[first + i]]) * _FACTOR
        chain ^= chain >> np.uint64(29)
    found = (chain >> np.uint64(32)).astype(np.uint32)
    if len(found) < FEW_CHAINS:
        found = np.concatenate([found, codes.astype(np.uint32)]) if words else np.zeros(1, dtype=np.uint32)
    return np.unique(found)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted signature sets."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def as_text(found: np.ndarray) -> str:
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def _rare_signatures(classes: DataFrame, least: float) -> DataFrame:
    """The rarest signatures of each set, as many as two sets of the wanted likeness can't both miss."""
    each = classes.select("class_id", "n", F.explode("signatures").alias("signature"))
    counts = each.groupBy("signature").agg(F.count(F.lit(1)).alias("count"))
    ranked = each.join(counts, "signature").groupBy("class_id", "n").agg(
        F.sort_array(F.collect_list(F.struct("count", "signature"))).alias("rarest"))
    needed = F.col("n") - F.ceil(F.col("n") * least - 1e-9).cast("int") + 1
    return ranked.select("class_id", "n", F.posexplode(F.slice("rarest", F.lit(1), needed)).alias("at", "rare")).select(
        "class_id", "n", "at", "rare.signature",
        F.floor(F.log("n") / -np.log(least) + 1e-9).alias("band"))


def near_copies(docs: DataFrame, work_dir: str, least: float = NEAR_COPY) -> tuple[DataFrame, DataFrame]:
    """All near copies by exact Jaccard similarity of signature sets, ``least`` or more.

    Returns two tables. The first has a row per document: ``doc_id`` and ``class_id``, the
    smallest id with the same fingerprint. The second links classes: ``class_id``,
    ``other_id`` and ``likeness``, each pair once. A null text is empty; documents without
    an id are left out; an empty table gives two empty ones.

    Sets are dealt into bands of length, so that only neighbouring bands can hold similar
    sets, and meet where they share one of their rarest signatures. Pairs that could not
    reach the likeness even if all later signatures agreed are dropped before the comparison.
    """
    @F.pandas_udf("array<long>")
    def sets(texts: pd.Series) -> pd.Series:
        return pd.Series([signatures(t).astype(np.int64) for t in texts], dtype=object)

    found = docs.filter("doc_id is not null").select("doc_id", sets("text").alias("signatures"))
    found = stored(found.withColumn("print", F.sha2(F.array_join(F.col("signatures").cast("array<string>"), ","), 256)),
                   f"{work_dir}/signatures")
    classes = stored(found.groupBy("print").agg(F.min("doc_id").alias("class_id"), F.first("signatures").alias("signatures"))
                     .withColumn("n", F.size("signatures")), f"{work_dir}/classes")
    rare = stored(_rare_signatures(classes, least), f"{work_dir}/rare")
    longer = rare.select("signature", F.col("class_id").alias("other_id"), F.col("n").alias("m"), F.col("at").alias("to"),
                         F.explode(F.array("band", F.col("band") - 1)).alias("band"))
    reachable = F.least(F.col("n") - F.col("at"), F.col("m") - F.col("to")) + F.least("at", "to")
    pairs = (rare.join(longer, ["signature", "band"])
             .filter("n < m or (n = m and class_id < other_id)").filter(F.col("n") >= F.col("m") * least - 1e-9)
             .filter(reachable * (1 + least) >= (F.col("n") + F.col("m")) * least - 1e-9)
             .select("class_id", "other_id").distinct())
    other = classes.select(F.col("class_id").alias("other_id"), F.col("signatures").alias("others"))
    shared = F.size(F.array_intersect("signatures", "others"))
    links = (pairs.join(classes.select("class_id", "signatures"), "class_id").join(other, "other_id")
             .select("class_id", "other_id", (shared / (F.size("signatures") + F.size("others") - shared)).alias("likeness"))
             .filter(F.col("likeness") >= least - 1e-9))
    return found.select("doc_id", "print").join(classes.select("print", "class_id"), "print").drop("print"), links


def _with_following(docs: DataFrame) -> DataFrame:
    """Documents dealt into ranges of ``doc_id``, each closed by the first one of the next range.

    One exchange moves each text once. The last range is closed by the very first document.
    """
    parts = shuffle_partitions(docs.sparkSession)
    inner = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    ranges = Bucketizer(splits=[-float("inf"), *inner, float("inf")], inputCol="doc_id", outputCol="range")
    docs = ranges.transform(docs) if inner else docs.withColumn("range", F.lit(0.0))
    firsts = sorted((r["range"], r["first"]) for r in docs.groupBy("range").agg(F.min("doc_id").alias("first")).collect())
    closing = [(first, before) for (_, first), (before, _) in zip(firsts, [*firsts[-1:], *firsts[:-1]])]
    closing = docs.sparkSession.createDataFrame(closing, "doc_id long, closes double")
    closed = (docs.join(F.broadcast(closing), "doc_id").dropDuplicates(["doc_id"])
              .select("doc_id", "text", F.col("closes").alias("range"), F.lit(True).alias("closing")))
    return (docs.select("doc_id", "text", "range", F.lit(False).alias("closing")).unionByName(closed)
            .repartitionById(parts, F.col("range").cast("int")).sortWithinPartitions("range", "closing", "doc_id"))


def edit_resistance(docs: DataFrame) -> DataFrame:
    """How well each document's fingerprint survives an edit, and how it differs from a neighbour's.

    The edit replaces the last quarter of the text's characters by the start of the next
    document (by ``doc_id``; the first one follows the last). Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next`` (likeness to the edited and to the next text). A null text is empty.
    """
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for part in parts:
            rows = []
            for doc_id, text, closing in zip(part["doc_id"], part["text"].fillna(""), part["closing"]):
                found = signatures(text)
                if before:
                    earlier, old, own = before
                    kept = len(old) - len(old) // 4
                    edited = old[:kept] + text[:len(old) - kept]
                    new = signatures(edited)
                    rows.append((earlier, len(old), hashlib.sha256(edited.encode()).hexdigest(), as_text(own),
                                 as_text(new), likeness(own, new), likeness(own, found)))
                before = None if closing else (doc_id, text, found)
            yield pd.DataFrame(rows, columns=columns)

    if docs.isEmpty():
        docs = docs.limit(0)
    return _with_following(docs.select("doc_id", "text")).mapInPandas(
        batches, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")
