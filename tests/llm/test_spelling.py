"""Spelling variants against comparing all words. All texts are made up for the tests."""

import collections
import random
import re
import zlib

import pytest

from feedmart.llm.spelling import one_edit, word_counts, word_forms


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    return any(a[:i] + b[i:i + 1] + a[i + (len(a) == len(b)):] == b for i in range(len(b)))


def plain_forms(counts):
    out = {}
    for word, n in counts.items():
        others = sorted((-counts[w], w) for w in counts if near(word, w))
        good = bool(others) and -others[0][0] >= 2 * n
        out[word] = (others[0][1] if good else None, len(others), -others[0][0] if good else None)
    roots = {}
    for word in counts:
        root = word
        while out[root][0]:
            root = out[root][0]
        roots[word] = root
    return {w: (form, roots[w], counts[w], n_near, form_n) for w, (form, n_near, form_n) in out.items()}


def check(spark, counts):
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    found = {r.word: tuple(r)[1:] for r in word_forms(table).collect()}
    assert found == plain_forms(counts)


def test_forms_equal_comparing_all_words(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(700)}
    long = "".join(rng.choices("abcdefgh", k=70))
    words |= {long, long[:60] + "x" + long[60:], long[:5] + long[6:], long + "y", "x" + long, "aaaaa", "aaaaaa", "aaaaaaa"}
    words |= {"".join(rng.choices("abcdefghij", k=rng.randint(28, 36))) for _ in range(20)}
    words |= {w[:31] + "q" + w[31:] for w in words if len(w) > 31} | {w[:-1] for w in words if len(w) > 30}
    check(spark, {w: int(3 * 2 ** rng.uniform(0, 9)) for w in sorted(words)})


def test_a_large_block_takes_several_tiles(spark):
    letters = "abcdefghijklm"
    check(spark, {"zz" + a + b + c: 3 + (ord(a) * ord(b) * ord(c)) % 50 for a in letters for b in letters for c in letters[:4]})


def test_edits():
    assert one_edit("abcde", "abxde") == 2 and one_edit("abcde", "abcdef") == 5 and one_edit("abcde", "xabcde") == 0
    assert one_edit("abcde", "abcde") is None and one_edit("abcde", "abxdx") is None and one_edit("abcde", "abcxyz") is None


def test_words_of_whole_texts(spark):
    rng = random.Random(6)
    names = ["Straße", "ÉTUDES", "Étudés", "letters", "LeTTers", "x" * 5000, "a×b÷cde", "four", "İstanbul", "éééééé"]
    rows = [(i, " ".join(rng.choices(names, k=40)) + "-letters_1") for i in range(150)] + [(None, "letters"), (900, None), (901, "")]
    expected = collections.Counter()
    for i, text in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            code = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            expected[run if code % 97 else run[:code % len(run)] + run[code % len(run) + 1:]] += 1
    found = word_counts(spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, word string"))
    assert {r.word: r.n for r in found.collect()} == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}


@pytest.mark.parametrize("rows", [[], [("alone", 3)]])
def test_words_without_near_ones(spark, rows):
    found = word_forms(spark.createDataFrame(rows, "word string, n bigint")).collect()
    assert [tuple(r) for r in found] == [(w, None, w, n, 0, None) for w, n in rows]
