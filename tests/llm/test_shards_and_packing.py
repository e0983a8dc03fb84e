"""Balanced shards, gapless numbering, and packing of token pieces."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from barsignal.llm import packing, sharding
from barsignal.llm.rows import numbered
from barsignal.session import new_work_dir

DOCS = "doc_id long, text string, shard string"


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_numbers_have_no_gaps(spark):
    rows = spark.createDataFrame([(i, "ab"[i % 7 == 0]) for i in range(500)], "id long, key string")
    found = numbered(rows, ["key"], ["id"], "at").toPandas()
    for _, own in found.groupby("key"):
        assert sorted(own["at"]) == list(range(len(own)))


def test_shards_keep_equal_texts_together_and_balance(spark):
    rng = np.random.default_rng(1)
    texts = ["word " * int(n) for n in rng.integers(1, 400, 600)] + ["a copied text"] * 40 + [None, ""]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)
    found = sharding.shard(docs, new_work_dir(spark, "test"), 4).toPandas().set_index("doc_id").sort_index()
    assert list(found["size"]) == [len((t or "").encode()) + 1 for t in texts]
    assert list(found["text_crc32"]) == [zlib.crc32((t or "").encode()) for t in texts]
    assert found.loc[600:639, "shard"].nunique() == 1
    assert found.loc[640, "shard"] == found.loc[641, "shard"]  # null counts as empty
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    for _, own in found.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))


def test_a_group_larger_than_a_shard_is_split_evenly(spark):
    docs = spark.createDataFrame([(i, "same" if i < 300 else f"other {i}", "") for i in range(400)], DOCS)
    found = sharding.shard(docs, new_work_dir(spark, "test"), 4).toPandas()
    counts = found["shard"].value_counts()
    assert len(counts) == 4 and counts.max() - counts.min() <= 12


def test_shards_of_an_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert sharding.shard(docs, new_work_dir(spark, "test"), 4).count() == 0


def test_encoder_equals_the_tokenizer(tokenizer_path):
    tokenizer, encoder = Tokenizer.from_file(tokenizer_path), packing.TokenEncoder(tokenizer_path)
    for text in ["", " ", "plain words, here.", "a  b   c \n\n d\n e ", "tab\t\tx\r\n", "it's <|endoftext|> 12 ½ 漢字",
                 "trailing  ", "\n\n\nlead", "naïve Ünïcode — dash…"]:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, text


def test_very_long_white_space_is_encoded(tokenizer_path):
    text = "a" + " " * 1_000_000 + "b\n" + "\n" * 60_000 + "<|endoftext|> c"
    found = np.frombuffer(packing.TokenEncoder(tokenizer_path).encode(text), "<u4").tolist()
    assert found == Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids


def test_configurations_cover_every_piece_with_little_waste():
    rng = np.random.default_rng(2)
    counts = np.bincount(rng.integers(1, 257, 3000), minlength=257)
    plan = packing.configurations(counts)
    covered = np.zeros_like(counts)
    for found, times in plan:
        assert sum(n * size for size, n in found.items()) <= 256
        for size, n in found.items():
            covered[size] += n * times
    assert (covered == counts).all()
    assert sum(times for _, times in plan) <= 1.02 * (counts * np.arange(257)).sum() / 256 + 1


def test_skewed_lengths_need_few_more_sequences_than_the_lower_bound():
    three = np.zeros(2049, dtype=np.int64)
    three[[1364, 684, 36]] = 1000, 1000, 19000  # best: 1364 beside 684, and 56 short ones together
    hot = np.bincount(np.random.default_rng(3).integers(20, 257, 4000), minlength=257)
    hot[90] += 3000
    for counts, known in ((three, 1000 + 19000 / 56), (hot, np.inf)):
        plan, bound = packing.configurations(counts), packing.lower_bound(counts)
        covered = np.zeros_like(counts)
        for found, times in plan:
            assert sum(n * size for size, n in found.items()) < len(counts)
            for size, n in found.items():
                covered[size] += n * times
        assert (covered == counts).all()
        assert bound <= known + 1e-6
        assert sum(times for _, times in plan) <= 1.015 * bound + 1


def test_packed_documents_round_trip(spark, tokenizer_path):
    texts = ["one two three", None, "", "long text " * 400, "one two three", "x" * 300] * 5
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)
    found = packing.packed_documents(docs, tokenizer_path, new_work_dir(spark, "test"), 128).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, own in found.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        assert own["length"].sum() == len(ids)
        assert (own["length"].iloc[1:] == 128).all()
        for piece in own.itertuples():
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start:piece.start + piece.length].tobytes())
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert list(own["offset"]) == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() <= 128


def test_packing_an_empty_table(spark, tokenizer_path):
    docs = spark.createDataFrame([], DOCS)
    assert packing.packed_documents(docs, tokenizer_path, new_work_dir(spark, "test")).count() == 0
