"""Toxicity, languages and URLs: held-out accuracy and odd rows. All texts are made up for the tests."""

import random
import tracemalloc

import numpy as np

from windledger.llm import language, toxicity, url_filter


def _texts(words, count, seed, extra=()):
    pick = random.Random(seed)
    return [" ".join([pick.choice(words) for _ in range(30)] + list(extra)) for _ in range(count)]


CALM = "river stone garden morning window letter bridge harbour winter silver music paper".split()


def test_toxicity_separates_unseen_texts(spark):
    texts = _texts(CALM, 60, 1) + _texts(CALM, 40, 2, ["idiot"])
    rows = [(i, text, i >= 60) for i, text in enumerate(texts)]
    documents = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame(
        [(i, int(bad)) for i, _, bad in rows] + [(0, 0), (1, None), (None, 1)], "doc_id long, toxic int"
    )
    model = toxicity.learn_toxicity(documents, labels)
    assert all(model.score(t) < 0.5 for t in _texts(CALM, 20, 3))
    assert all(model.score(t) >= 0.5 for t in _texts(CALM, 20, 4, ["Idiot"]))
    assert 0 <= model.score(None) == model.score("") < 0.5


def test_toxicity_without_labels_calls_nothing_toxic(spark):
    documents = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.learn_toxicity(documents, labels).score("anything") < 0.01


def test_languages_of_unseen_texts(spark):
    words = {"en": "the house and with this water".split(), "de": "das haus und mit dieser wasser".split()}
    rows = [(i, t, lang) for lang in words for i, t in enumerate(_texts(words[lang], 40, lang))]
    rows += [(900, None, "en"), (901, "the house", None), (None, "das haus", "de"), (1, rows[1][1], "en")]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for lang in words:
        found = [model.predict(t) for t in _texts(words[lang], 10, 99)]
        assert all(name == lang and 0.5 < score <= 1 for name, score in found)
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0)


def test_no_languages_to_learn(spark):
    model = language.learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert model.predict("hello") == ("und", 0.0)


def test_urls_by_rule_and_model(spark):
    urls = [
        ("http://WWW.Example.org/es/1?x", "www.example.org", "/es/1", "example.org/es/", "block"),
        ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://a.com/de/", "a.com", "/de/", "com/de/", "block"),
        ("http://casino-pills.net/order", "casino-pills.net", "/order", None, "block"),
        ("http://city-library.net/wiki/ocean", "city-library.net", "/wiki/ocean", None, "allow"),
    ]
    pages = spark.createDataFrame(
        [(i, u[0], "x") for i, u in enumerate(urls)] + [(90, None, "x"), (91, "no scheme", "x"), (92, "a://", "x")],
        "page_id long, url string, host string",
    )
    model = url_filter.learn_urls(url_filter.labelled_urls(spark))
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, model).collect()}
    assert [got[i] for i in range(len(urls))] == [u[1:] for u in urls]
    assert all(got[i][:3] == ("", "", None) for i in (90, 91, 92))


def test_training_rows_stay_within_their_bound(spark, monkeypatch):
    """One id with many texts counts no more often than the bound allows."""
    texts = _texts(CALM, 300, 5) + _texts(CALM, 20, 6, ["idiot"])
    rows = [(1 if i < 300 else i, text, "en") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i >= 300)) for i in [1, *range(300, 320)]], "doc_id long, toxic int")
    sizes, fit, lead = [], toxicity._fit, language._follow_the_leader
    monkeypatch.setattr(toxicity, "_fit", lambda found, *rest: sizes.append(len(found)) or fit(found, *rest))
    monkeypatch.setattr(language, "_follow_the_leader", lambda found, *rest: sizes.append(len(found)) or lead(found, *rest))
    toxicity.learn_toxicity(documents, labels, training_rows=10)
    language.learn_languages(documents, rows_per_language=10)
    assert sizes[0] <= 10 and sizes[1] <= 10


def test_the_toxicity_fit_holds_its_ngrams_once():
    found = [np.array([1, 2, 3], np.uint32), np.array([2, 5], np.uint32), np.array([], np.uint32)]
    weights, _ = toxicity._fit(found, np.array([1.0, 0.0, 0.0]), 8)
    assert found == [] and weights[1] > 0 > weights[5]


def test_the_toxicity_fit_takes_little_more_than_its_ngrams():
    found = [np.arange(i % 7, 60_000, 7, dtype=np.uint32) for i in range(1000)]
    held = sum(x.nbytes for x in found)
    tracemalloc.start()
    try:
        toxicity._fit(found, np.arange(1000) % 2.0, 1 << 16)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2 * held
