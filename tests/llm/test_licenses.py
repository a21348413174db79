"""License labels against plain searches. All texts are made up for the tests."""

import random
import re

from feedmart.llm.licenses import NOTICES, PHRASES, label_licenses


def plain(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = [(i, label) for label, phrase in PHRASES for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(8)
    parts = ["mit", "MIT", "License", "license", "apache", "general", "public", "Public", "é", ",", "-", "the", "mİt", "licenſe", "x1"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "license", "mit", "MIT-License", "general\npublic  license", "mit license " * 3000, "mit license", "general public"]
    rows = list(enumerate(texts)) + [(None, "mit license"), (None, "mit license"), (7, "apache license mit license"), (7, "none")]
    found = label_licenses(spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, label string"))
    expected = sorted(((i, *plain(t)) for i, t in rows), key=repr)
    assert sorted((tuple(r)[:6] for r in found.collect()), key=repr) == expected
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in found.collect())


def test_notices_bear_small_changes(spark):
    text = dict(reversed(NOTICES))["mit"]
    words = text.split()
    changed = words[:12] + ["hereby", "also"] + words[12:30] + words[31:]
    scattered = sorted(words)
    rows = [(1, f"Some code. {text} And more."), (2, " ".join(changed)), (3, " ".join(scattered)), (4, " ".join(words[:25])),
            (5, f"{text} {text}"), (6, "Licensed under CC BY-NC 4.0."), (7, "licensed under a CC BY")]
    found = {r.doc_id: r for r in label_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [found[i].labels for i in range(1, 8)] == ["mit", "mit", "", "", "mit", "cc-by", ""]
    assert found[1].score == 1 and 0.8 <= found[2].score < 1 and found[3].score == 0 and found[1].base_labels == ""


def test_no_documents(spark):
    assert label_licenses(spark.createDataFrame([], "doc_id bigint, text string")).isEmpty()


def test_no_python_on_executors(spark, capsys):
    label_licenses(spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
