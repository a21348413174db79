"""Exact and near duplicates against brute force, on texts made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from feedmart.llm.exact_dedup import RadixTrie, common_length, drop_exact_copies, exact_duplicates
from feedmart.llm.near_dedup import keep_one_of_each, linked_sets, near_duplicates

SCHEMA = "doc_id bigint, text string, lang string, kept string"


def made_up_texts(n=120, seed=5):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(rng.choice([3, 40, 90, 200]))] for _ in range(n // 6)]
    out = []
    for i in range(n):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            text[rng.randrange(len(text))] = rng.choice(words)
        out.append(" ".join(text).upper() if i % 7 == 0 else " ".join(text))
    return out


def brute_components(texts, percent):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and root[i] != root[j] and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root, [len(s) for s in sets]


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(spark, percent):
    texts = made_up_texts() + [None, "", "   ", "one two", "ONE  two", "x " * 5000]
    rows = [(i, t, None, "clash") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), percent).collect()}
    root, sizes = brute_components(texts, percent)
    assert [found[i].component_id for i in range(len(texts))] == root
    assert [found[i].n_shingles for i in range(len(texts))] == sizes
    assert all(found[i].kept == (root[i] == i) for i in found)


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"a{i}" for i in range(30))
    rows = [(None, text, "x", None), (4, text, "x", None), (4, text, "x", None), (9, text, None, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "kept"]
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [(False, 4), (False, 4), (True, None)]


def test_linked_sets_reach_over_chains():
    sets = [np.arange(i, i + 40) for i in range(0, 12, 2)] + [np.arange(500, 540)]
    assert sorted(linked_sets(list("gfedcba"), sets, 80)) == [(x, "b") for x in "bcdefg"]


def brute_exact(rows):
    groups = {}
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, text in rows:
        groups.setdefault((text or "").translate(low), []).append(i)
    return {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}


def test_exact_duplicates_match_brute_force(spark):
    texts = [None, "", "É", "é", "A b", "a B", "ab", "long " * 30_000, "LONG " * 30_000] + ["same"] * 40
    rows = list(enumerate(texts))
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == brute_exact(rows)


def test_exact_copies_of_odd_tables(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a", "x", "k"), (1, "a", "x", "k"), (None, "A", None, None), (1, "b", "x", None), (None, "c", None, None)]
    left = drop_exact_copies(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.text, r.doc_id) for r in left.collect()) == [("a", 1), ("b", 1), ("c", None)]


def test_trie_spills_subtrees_without_losing_owners():
    rng = random.Random(3)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(0, 60))) for _ in range(600)]
    texts += [b"shared prefix " * 20 + t for t in texts]
    for limit in (1 << 30, 2_000, 50):
        trie = RadixTrie(limit=limit)
        for i, text in enumerate(texts):
            trie.insert(text, [i, i, 1, [i]])
        owners = list(trie.owners())
        assert len(owners) == len(set(texts))
        for best, _, count, members in owners:
            assert best == max(members) and count == len(members)
            assert len({texts[m] for m in members}) == 1


def test_common_length():
    assert [common_length(*x) for x in ((b"", b"a"), (b"abc", b"abd"), (b"ab", b"abc"), (b"x", b"y"))] == [0, 2, 2, 0]
