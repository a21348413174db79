"""Word finding, packing, decontamination and scores against plain Python versions.

All texts are made up for the tests.
"""

import collections
import hashlib
import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmart.llm.decontamination import contamination, find_passages, positional_index
from feedmart.llm.language_model import log_rising, score_texts
from feedmart.llm.packing import OpenSequences, pack_documents, token_pieces
from feedmart.llm.tokens import Encoder, tokenizer_path
from feedmart.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, find_words, shingle_hashes

ODD = ["", None, " a", "A\tb\nC  ", "é É x1-2", "\u00a0nb", "z" * 200_000 + " q", "a b c d e f", "A B C D E F", "!!", "x\x1cy"]


@pytest.mark.parametrize("separators,pattern", [
    (WHITE_SPACE, rb"[^\x20\x09-\x0D]+"), (NOT_ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_words_match_the_pattern(separators, pattern):
    words = find_words(pa.array(ODD), separators)
    expected = [re.findall(pattern, (t or "").encode().lower()) for t in ODD]
    flat = [w for ws in expected for w in ws]
    assert words.counts.tolist() == [len(w) for w in expected]
    assert [w.encode() for w in words.text(np.arange(len(flat))).to_pylist()] == flat
    assert len(set(words.hashes.tolist())) == len(set(flat))


def test_shingles_of_equal_words_are_equal():
    hashes, first = shingle_hashes(find_words(pa.array(ODD)), 5)
    runs = [hashes[a:b].tolist() for a, b in zip(first, first[1:])]
    assert runs[7] == runs[8] and len(runs[7]) == 2 and len(runs[2]) == 1 and not runs[0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_equal_the_library(name):
    path = tokenizer_path(name)
    own, library = Encoder(path), Tokenizer.from_file(path)
    for text in ["", "Hello  world \n\n x", "it's 12 ÀÉ  ", "<|endoftext|> a", "日本語 ok", "a" * 3000, " " * 1_000_000 + "a"]:
        assert own.ids(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_tight(spark):
    texts = [None, "", "word " * 9000] + [f"some text {i} " * (i % 40) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    path = tokenizer_path("byte_bpe_50k.json")
    ids = collections.defaultdict(dict)
    for r in token_pieces(docs, path, 128).collect():
        ids[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4").tolist()
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        pieces = [ids[i][k] for k in range(len(ids[i]))]
        assert sum(pieces, []) == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(len(p) == 128 for p in pieces[1:])
    packed = pack_documents(docs, path, 128).collect()
    by_sequence = collections.defaultdict(list)
    for r in packed:
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id][r.piece]
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert len(by_sequence) <= math.ceil(sum(r.length for r in packed) / 128) + 1
    assert pack_documents(docs.limit(0), path).count() == 0


def test_tightest_open_sequence():
    rng, bins, held = np.random.default_rng(1), OpenSequences(50), collections.Counter()
    for i in range(3000):
        size = int(rng.integers(1, 50))
        if rng.random() < 0.5:
            bins.add(size, i)
            held[size] += 1
        else:
            fits = [c for c in held if held[c] and c >= size]
            found = bins.take_tightest(size)
            assert (found and found[0]) == (min(fits) if fits else None)
            if found:
                held[found[0]] -= 1


def test_contamination_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    words = [f"t{i}" for i in range(60)]
    items = [(i, " ".join(rng.choice(words, n))) for i, n in enumerate((30, 13, 5, 1, 40))] + [(7, None), (8, "--"), (None, "solo")]
    texts = [" ".join(rng.choice(words, 120)) for _ in range(30)] + [None, "", "SOLO?", items[0][1].upper(), items[4][1] + " t1"]
    texts += [f"{' '.join(rng.choice(words, 50))} {items[k % 5][1]}, {items[0][1]}" for k in range(20)]
    found = {r.doc_id: r for r in contamination(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
        spark.createDataFrame(items * 2, "item_id bigint, text string")).collect()}
    split = re.compile(r"[0-9a-z]+").findall
    for i, text in enumerate(texts):
        w = split((text or "").lower())
        hit, names = set(), set()
        for item_id, item in items:
            v = split((item or "").lower())
            n = min(13, len(v))
            for a in range(len(v) - n + 1 if v else 0):
                for b in range(len(w) - n + 1):
                    if w[b:b + n] == v[a:a + n]:
                        hit |= set(range(b, b + n))
                        names |= {item_id} - {None}
        digest = hashlib.sha256(",".join(sorted(map(str, names))).encode()).hexdigest()
        assert tuple(found[i]) == (i, len(w), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(w))


def test_proximity_needs_all_terms_nearby(spark):
    docs = spark.createDataFrame([(1, "red x x blue"), (2, "blue x x x x red"), (3, "red only")], "doc_id bigint, text string")
    items = spark.createDataFrame([("q", "blue red")], "item_id string, text string")
    near = find_passages(positional_index(docs), items, distance=3)
    assert [(r.item_id, r.end - r.start) for r in near.collect()] == [("q", 1)]


def test_language_model_scores(spark):
    texts = [None, "", "the cat sat", "the the The", "unseen wordz", "the dog sat on the cat"] * 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 6 != 4).collect()}
    counts = collections.Counter()
    for i, text in enumerate(texts):
        counts.update((text or "").lower().split() + ["\n"] if i % 6 != 4 else [])
    total = sum(counts.values())
    for i, text in enumerate(texts):
        tokens = (text or "").lower().split() + ["\n"]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0 and r.bits_per_byte > 0
    assert found[4].score < found[2].score
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_language_model_scores_depend_on_word_order(spark):
    cycle = "one two three four five six seven eight nine ten".split()
    texts = [" ".join(cycle[(k + i) % 10] for i in range(30)) for k in range(10)] * 20
    held = [" ".join(cycle), " ".join(reversed(cycle)), " ".join(sorted(cycle))]
    docs = spark.createDataFrame(list(enumerate(texts + held)), "doc_id bigint, text string")
    found = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < len(texts)).collect()}
    forward, backward, mixed = (found[len(texts) + i] for i in range(3))
    assert forward > backward + 3 and forward > mixed + 3


def test_language_model_knows_passages_of_other_texts(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choice(words, 80)) for _ in range(1500)]
    texts += [texts[0], texts[1], "new start " + texts[2]]  # copies: one learned, two held out
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.bits_per_byte for r in score_texts(docs, F.col("doc_id") <= 1500).collect()}
    copies = {0, 1500, 1501, 1502}
    assert len(found) == len(texts)
    assert max(found[i] for i in copies) < 0.6 * min(b for i, b in found.items() if i not in copies)


def test_log_rising_is_a_product():
    x, n = np.array([0.3, 2.0, 1e-9, 5.0]), np.array([4, 1, 2, 0])
    assert log_rising(x, n) == pytest.approx(np.log10([0.3 * 1.3 * 2.3 * 3.3, 2.0, 1e-9 * (1 + 1e-9), 1.0]), abs=1e-8)
