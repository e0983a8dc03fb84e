"""SimHash groups and spot signatures against plain versions."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import xxhash

from barsignal.llm import simhash, spot_signatures
from barsignal.session import new_work_dir

DOCS = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text: str | None) -> int:
    data = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())
    words = re.findall(rb"[^\x20\x09-\x0D]+", data)
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(prints: np.ndarray) -> np.ndarray:
    label = np.arange(len(prints))
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= simhash.MAX_BITS):
            label[label == max(label[i], label[j])] = min(label[i], label[j])
    return label


def near_prints(n: int, seed: int) -> np.ndarray:
    """Random fingerprints, a third of them a few bits from an earlier one."""
    rng = np.random.default_rng(seed)
    prints = rng.integers(0, 1 << 63, n, dtype=np.uint64)
    for i in range(2 * n // 3, n):
        prints[i] = prints[rng.integers(0, i)]
        for bit in rng.integers(0, 64, rng.integers(0, 5)):
            prints[i] ^= np.uint64(1 << int(bit))
    return prints


def test_fingerprints_equal_the_plain_ones():
    for text in [None, "", " \n", "One", "one TWO", "Ä ß É", "a b c d e f g", "the the the the the", "x y z w"]:
        assert simhash.fingerprint(text) == plain_fingerprint(text), text


def test_every_near_pair_shares_a_leaf():
    prints = near_prints(6000, 3)
    nodes = simhash.build_tree(prints, 20, simhash.MAX_BITS)
    assert nodes
    rows, leaves = simhash.route(prints, nodes, simhash.MAX_BITS)
    homes = [set() for _ in prints]
    for row, leaf in zip(rows, leaves):
        homes[row].add(leaf)
    for i in range(4000, 6000):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= simhash.MAX_BITS):
            assert homes[i] & homes[j]


def test_links_within_a_leaf_equal_brute_force():
    prints = np.unique(near_prints(3000, 4))
    assert (simhash.link(prints, simhash.MAX_BITS) == plain_groups(prints)).all()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = simhash.components(spark.createDataFrame(links, "a long, b long"), new_work_dir(spark, "test"))
    found = {r["node"]: r["root"] for r in found.collect()}
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 140)}


def test_near_duplicates_group_copies_and_edits(spark):
    base = " ".join(f"word{i * i % 97}" for i in range(400))
    texts = [base, "an unrelated text about something else", base + " end", None, "", base, "AN unrelated text about something else"]
    docs = spark.createDataFrame([(10 * i, t, "clash") for i, t in enumerate(texts)], DOCS)
    found = simhash.near_duplicates(docs, new_work_dir(spark, "test")).toPandas().set_index("doc_id")
    prints = np.array([plain_fingerprint(t) for t in texts], dtype=np.uint64)
    assert list(found["fingerprint"].sort_index()) == prints.view(np.int64).tolist()
    assert list(found["component_id"].sort_index()) == [10 * i for i in plain_groups(prints)]


def test_near_duplicates_of_an_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS), new_work_dir(spark, "test")).count() == 0


def test_signatures_survive_edits_elsewhere():
    text = "the quick brown fox jumps over a lazy sleeping dog and the old farmer looks on from his wide green field"
    edited = text.replace("wide green field", "narrow little porch")
    other = "we sell cheap phones to all who ask for them in the big city shops of our fair country"
    own = spot_signatures.signatures(text)
    assert spot_signatures.likeness(own, own) == 1
    # Two of the six chains reach into the edited words.
    assert spot_signatures.likeness(own, spot_signatures.signatures(edited)) == 4 / 8
    assert spot_signatures.likeness(own, spot_signatures.signatures(other)) < 0.1


def test_edit_resistance_compares_with_the_next_document(spark):
    texts = {5: "short", 1: None, 30: "the cat sat on the mat " * 30, 12: "", 44: "ein Text mit der Zahl " * 9, 13: "é" * 50}
    found = spot_signatures.edit_resistance(spark.createDataFrame([(i, t, "") for i, t in texts.items()], DOCS))
    found, ids = found.toPandas().set_index("doc_id"), sorted(texts)
    assert sorted(found.index) == ids
    for doc_id, after in zip(ids, [*ids[1:], ids[0]]):
        text, following = texts[doc_id] or "", texts[after] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        row = found.loc[doc_id]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["edited_fingerprint"] == spot_signatures.as_text(spot_signatures.signatures(edited))


def test_edit_resistance_of_one_and_of_no_document(spark):
    one = spark.createDataFrame([(1, "only one text here", "")], DOCS)
    assert spot_signatures.edit_resistance(one).count() == 1
    assert spot_signatures.edit_resistance(one.limit(0)).count() == 0


def test_near_copies_equal_comparing_all_with_all(spark):
    rng = np.random.default_rng(4)
    plain = ["the", "of", "and", *("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(300))]
    texts = [" ".join(rng.choice(plain, n, p=[0.1, 0.1, 0.1, *[0.7 / 300] * 300])) for n in (3, 9, 40, 90, 200, 400)]
    for text in texts * 10:
        words = text.split()
        for at in rng.integers(0, len(words), rng.integers(0, 1 + len(words) // 80)):
            words[at] = rng.choice(plain)
        texts.append(" ".join(words))
    rows = list(enumerate([*texts, None, "", " ... ", texts[3]])) + [(None, texts[0]), (2, texts[2])]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], DOCS)
    members, links = spot_signatures.near_copies(docs, new_work_dir(spark, "test"))

    sets = {i: spot_signatures.signatures(t) for i, t in rows if i is not None}
    own = {i: min(j for j in sets if np.array_equal(sets[i], sets[j])) for i in sets}
    assert sorted(tuple(r) for r in members.collect()) == sorted((i, own[i]) for i, _ in rows if i is not None)
    classes = sorted(set(own.values()))
    near = {(a, b): spot_signatures.likeness(sets[a], sets[b]) for a in classes for b in classes if a < b}
    near = {pair: x for pair, x in near.items() if x >= spot_signatures.NEAR_COPY}
    found = {tuple(sorted(r[:2])): r[2] for r in links.collect()}
    assert len(near) > 20 and found == near and links.count() == len(near)

    members, links = spot_signatures.near_copies(docs.limit(0), new_work_dir(spark, "test"))
    assert members.count() == links.count() == 0
