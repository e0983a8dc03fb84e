"""Balanced shards by vector bin packing.

Every group of equal texts is a vector of bytes, tokens and rows. Groups go, the
largest first, to the shard whose free capacity has the highest dot product with
the group's vector, so that all three measures fill up together.

Only a bounded number of items is placed one by one on Spark's driver: groups that
hold a noticeable share of the corpus on their own, and ``BINS`` bins that gather
all other groups by hash. Bins differ in size, and the small ones level the rest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.llm.rows import numbered, stored

BINS = 4096
#: A group is placed on its own from this share of one shard's capacity.
OWN_SHARE = 1 / 256
MEASURES = ("size", "tokens", "rows")


def place(vectors: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each item; ``vectors`` are shares of the corpus, one row per item.

    An item that fits nowhere goes where most room is left in the first measure.
    """
    free = np.full((n_shards, vectors.shape[1]), 1 / n_shards)
    shards = np.zeros(len(vectors), dtype=np.int32)
    for i in np.argsort(-vectors.max(axis=1), kind="stable"):
        left = free - vectors[i]
        score = free @ vectors[i]
        fits = left.min(axis=1) >= 0
        best = np.argmax(np.where(fits, score, -1)) if fits.any() else np.argmax(left[:, 0])
        free[best] = left[best]
        shards[i] = best
    return shards


def shard(docs: DataFrame, work_dir: str, n_shards: int = 8) -> DataFrame:
    """Put every document into one of ``n_shards`` shards of near-equal bytes, tokens and rows.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one), ``tokens`` (words),
    ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 within the shard).
    A null text counts as empty. Equal texts share a shard, unless they exceed one
    shard's capacity: such a group is dealt out evenly over several. An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")), f"{work_dir}/sized")
    total = sized.agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).first()
    total = np.maximum(1, np.array([x or 0 for x in total], dtype=float))

    groups = sized.groupBy("group").agg(
        F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
    share = F.greatest(*[F.col(m) / F.lit(float(t)) for m, t in zip(MEASURES, total)])
    even = F.pmod(F.xxhash64("group", F.lit(1)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    groups = stored(groups.withColumn("own", share >= OWN_SHARE / n_shards)
                    .withColumn("bin", F.floor(F.sqrt(even) * BINS).cast("int")), f"{work_dir}/groups")
    large = groups.filter("own").select("group", *MEASURES).toPandas()
    bins = groups.filter("not own").groupBy("bin").agg(
        *[F.sum(m).alias(m) for m in MEASURES]).toPandas()

    items, vectors = [], []
    for row in large.itertuples(index=False):
        vector = np.array([row.size, row.tokens, row.rows], dtype=float) / total
        parts = 1 if vector.max() <= 1 / n_shards else int(np.ceil(vector.max() * n_shards * 4))
        items += [(int(row.group), None, part, parts) for part in range(parts)]
        vectors += [vector / parts] * parts
    items += [(None, int(b), 0, 1) for b in bins["bin"]]
    vectors += list(bins[list(MEASURES)].to_numpy(dtype=float) / total)
    shards = place(np.array(vectors).reshape(-1, len(MEASURES)), n_shards)
    placed = spark.createDataFrame([(*item, int(s)) for item, s in zip(items, shards)],
                                   "group long, bin int, part int, parts int, shard int")

    keys = F.broadcast(placed.filter("group is not null and part = 0").select("group", "parts"))
    known = sized.join(keys, "group", "left")
    split = (numbered(known.filter("parts > 1"), ["group"], ["doc_id"], "_at")
             .withColumn("part", (F.col("_at") % F.col("parts")).cast("int")).drop("_at"))
    whole = known.filter("parts = 1").withColumn("part", F.lit(0))
    by_group = F.broadcast(placed.filter("group is not null").select("group", "part", "shard"))
    by_bin = F.broadcast(placed.filter("bin is not null").select("bin", "shard"))
    columns = ["doc_id", "size", "tokens", "text_crc32", "shard"]
    dealt = (split.unionByName(whole).join(by_group, ["group", "part"]).select(columns)
             .unionByName(known.filter("parts is null")
                          .withColumn("bin", F.floor(F.sqrt(even) * BINS).cast("int"))
                          .join(by_bin, "bin").select(columns)))
    return numbered(dealt, ["shard"], ["doc_id"], "slot")
