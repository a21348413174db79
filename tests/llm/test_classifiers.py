"""Classifiers by held-out accuracy, URL rules and token totals by brute force.

Texts, labels and URLs are made up for the tests.
"""

import random

import numpy as np
import pytest

from feedmart.llm.labelled import in_fold
from feedmart.llm.language_id import identify_languages, language_samples
from feedmart.llm.quality import drop_low_grades, fit_grades, grade_texts, likelihood_slopes
from feedmart.llm.token_counts import commit_batch, count_tokens, signed_changes, token_totals
from feedmart.llm.tokens import tokenizer_path
from feedmart.llm.toxicity import fit_toxicity, score_toxicity, swap_terms
from feedmart.llm.url_filter import judge_urls
from feedmart.session import scratch_path

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ver"]}


def text(rng, lang="aa", n=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, lang, text(rng, lang, rng.randint(5, 200))) for i, lang in enumerate(["aa", "bb"] * 150)]
    rows += [(900, None, None), (901, "aa", "12 !!"), (902, None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    held = in_fold("doc_id", 5, 0)
    found = identify_languages(docs, language_samples(docs, ~held))
    by_id = {r.doc_id: r for r in found.collect()}
    assert [by_id[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert sum(by_id[i].lang_pred == lang for i, lang, _ in rows[:300]) >= 294
    assert all(0 <= r.score <= 1 for r in by_id.values())
    assert identify_languages(docs.limit(3), {}).where("lang_pred = 'und'").count() == 3


def test_grades_separate_three_levels(spark):
    rng = random.Random(2)
    marks = ["!! ", "; ", " "]
    docs = [(i, text(rng).replace(" ", marks[i % 3])) for i in range(450)] + [(1000, None), (1001, "")]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 3) for i in range(0, 450) if i % 4] + [(5000, None)], "doc_id bigint, quality int")
    graded = {r.doc_id: r for r in grade_texts(docs, fit_grades(docs, labels)).collect()}
    assert sum(round(graded[i].expected_grade) == i % 3 for i in range(0, 450, 4)) >= 108
    left = {r.doc_id for r in drop_low_grades(docs, labels).collect()}
    assert sum((i in left) == (i % 3 > 0) for i in range(450)) >= 440
    unlabelled = grade_texts(docs, fit_grades(docs, labels.limit(0)))
    assert unlabelled.where("selected and expected_grade = 0").count() == docs.count()


def test_equal_texts_get_the_shares_of_their_grades(spark):
    docs = spark.createDataFrame([(i, "all the same words") for i in range(90)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 3) for i in range(90)], "doc_id bigint, quality int")
    model = fit_grades(docs, labels)
    found = grade_texts(docs, model).first()
    assert found.expected_grade == pytest.approx(1, abs=1e-3) and found.tail == pytest.approx(2 / 3, abs=1e-3)
    assert model.tails(np.zeros(1))[0, 1] == pytest.approx(1 / 3, abs=1e-3)


def test_likelihood_slopes_equal_differences():
    rng = np.random.default_rng(5)
    score, cuts, level = rng.normal(size=40), np.array([-0.7, 0.1, 1.4]), rng.integers(0, 4, 40)

    def likelihood(score, cuts):
        above = [1 / (1 + np.exp(-(score - c))) for c in cuts]
        tails = np.stack([np.ones(40), *above, np.zeros(40)])
        return np.log(tails[level, np.arange(40)] - tails[level + 1, np.arange(40)])

    by_score, by_threshold = likelihood_slopes(score, cuts, level)
    step = 1e-6
    assert np.allclose(by_score, (likelihood(score + step, cuts) - likelihood(score - step, cuts)) / (2 * step), atol=1e-6)
    for k in range(3):
        moved = np.eye(3)[k] * step
        slope = (likelihood(score, cuts + moved) - likelihood(score, cuts - moved)).sum() / (2 * step)
        assert by_threshold[k] == pytest.approx(slope, abs=1e-5)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert grade_texts(docs, fit_grades(docs, labels)).isEmpty()
    assert score_toxicity(docs, fit_toxicity(docs, labels)).isEmpty()
    assert identify_languages(docs, language_samples(docs)).isEmpty()
    rules = spark.createDataFrame([("org/", "allow")], "rule string, verdict string")
    assert judge_urls(spark.createDataFrame([], "page_id bigint, url string"), rules).isEmpty()


def test_identity_terms_do_not_raise_the_score(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        # In the labelled texts "muslims" stands in most toxic ones: a false lead.
        words = text(rng).split() + ["muslims"] * (rng.random() < (0.9 if toxic else 0.05)) + ["scoundrel"] * toxic
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    probe = spark.createDataFrame([(1, "we met muslims today"), (2, "we met people today"), (3, "a scoundrel"), (4, None)],
                                  "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in score_toxicity(probe, model).collect()}
    assert score[1] - score[2] < 0.05 and score[3] > 0.5 > score[1] and 0 <= score[4] <= 1


def test_swapped_terms_come_back():
    assert swap_terms("Women and Muslims, womenfolk") == "men and christians, womenfolk"
    assert swap_terms(swap_terms("women and men")) == "women and men"


def test_url_rules(spark):
    urls = [None, "no scheme", "http://", "http://A.example.org/en/12", "https://example.org/en/2?x=/es/", "ftp://notexample.org/en/1",
            "http://x.com/de/a", "http://x.com#/de/", "http://com/de/", "a://b://c.com/de/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    rules = spark.createDataFrame([("org/", "allow"), ("example.org/en/1", "block"), ("com/de/", "block"), ("com/de/", "allow"),
                                   (None, "block"), ("bad", "block")], "rule string, verdict string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert [found[i] for i in range(len(urls))] == [
        ("", None, "allow"), ("", None, "allow"), ("", None, "allow"), ("a.example.org", "example.org/en/1", "block"),
        ("example.org", "org/", "allow"), ("notexample.org", "org/", "allow"), ("x.com", "com/de/", "block"),
        ("x.com", None, "allow"), ("com", "com/de/", "block"), ("b:", None, "allow")]
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_token_totals_follow_signed_batches(spark):
    docs = spark.createDataFrame([(1, "s", "en", "a b c"), (2, "s", None, "d"), (3, None, "en", None), (4, "s", "en", "x y")],
                                 "doc_id bigint, source string, lang string, text string")
    counts = count_tokens(docs, {"one": tokenizer_path("byte_bpe_50k.json"), "two": tokenizer_path("word_bpe_49k.json")})
    store = scratch_path(spark, "totals")
    old, new = counts.where("doc_id = 4"), count_tokens(
        docs.where("doc_id = 4").selectExpr("doc_id", "source", "lang", "'x y z z' as text"), {"one": tokenizer_path("byte_bpe_50k.json")})
    for batch, changes in ((1, signed_changes(None, counts)), (2, signed_changes(counts.where("doc_id = 2"), None)),
                           (3, signed_changes(old.where("tokenizer = 'one'"), new)), (1, signed_changes(None, counts))):
        commit_batch(changes, store, batch)
    found = {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in token_totals(spark, store).collect()}
    assert found == {("s", "en", "one"): (2, 7), ("s", "en", "two"): (2, 5),
                     (None, "en", "one"): (1, 0), (None, "en", "two"): (1, 0)}
