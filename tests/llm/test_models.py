"""Trained operators: accuracy on texts that were held out, and odd documents."""

import random

import numpy as np
import pytest

from panel_analytics.llm.language_id import identify_languages
from panel_analytics.llm.pseudo_likelihood import score_likelihood
from panel_analytics.llm.toxicity import _Chains, _marginals, score_toxicity
from tests.llm.odd_texts import no_documents, odd_documents, odd_rows, sentence


def labelled_texts(n):
    """Made-up texts, a third of them with made-up insults that share a beginning."""
    rng, rows = random.Random(2), []
    for i in range(n):
        own = sentence(i, rng.randint(5, 200)).split()
        if i % 3 == 0:
            for _ in range(rng.randint(1, 3)):
                own.insert(rng.randrange(len(own)), "Zorkle" + rng.choice("abcdefghij") + rng.choice(["x", "yy", ""]) + ",")
        rows.append((i, " ".join(own), int(i % 3 == 0)))
    return rows


def test_toxic_words_are_tagged_in_new_texts(spark):
    rows = labelled_texts(600)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs.drop("toxic"), docs.where("doc_id < 300")).collect()}
    for i, text, toxic in rows:
        assert (found[i].score >= 0.7) == bool(toxic)
        assert all(text[span.start:span.end].startswith("Zorkle") for span in found[i].spans)
        assert len(found[i].spans) == text.count("Zorkle")


def test_learning_from_long_texts_only(spark, monkeypatch):
    monkeypatch.setattr("panel_analytics.llm.toxicity.SAMPLE_CHARS", 1_000_000)
    rows = []
    for i in range(80):
        own = sentence(i, 5000).split()
        if i % 2:
            own.insert(i * 60, "zorkle")  # a made-up insult somewhere in the text
        rows.append((i, " ".join(own), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r.score for r in score_toxicity(docs, docs.where("doc_id < 60")).collect()}
    assert all((found[i] >= 0.7) == bool(toxic) for i, _, toxic in rows)


def test_toxicity_of_odd_documents(spark):
    labels = spark.createDataFrame([(5, 0), (6, 1), (None, 1), (7, None), (99, 1)], "doc_id long, toxic int")
    for own in (labels, labels.limit(0)):
        found = score_toxicity(odd_documents(spark), own).collect()
        assert len(found) == len(odd_rows()) and all(0 <= r.score <= 1 for r in found)
    assert score_toxicity(no_documents(spark), labels).count() == 0


def test_marginals_equal_sum_over_all_taggings():
    random_ = np.random.default_rng(4)
    odds, switch = random_.uniform(0.1, 3, 7), random_.uniform(0.2, 2, (2, 2))
    total, tagged = 0.0, np.zeros(7)
    pairs_wanted = np.zeros((2, 2))
    for code in range(128):
        tags = [code >> k & 1 for k in range(7)]
        weight = np.prod([odds[k] if tag else 1 for k, tag in enumerate(tags)])
        weight *= np.prod([switch[a, b] for a, b in zip(tags, tags[1:])])
        total += weight
        tagged += weight * np.array(tags)
        for a, b in zip(tags, tags[1:]):
            pairs_wanted[a, b] += weight
    pairs = np.zeros((2, 2))
    assert np.allclose(_marginals(odds, _Chains(np.array([7])), switch, pairs), tagged / total, atol=1e-5)
    assert np.allclose(pairs, pairs_wanted / total, atol=1e-5)


@pytest.fixture(scope="module")
def three_languages():
    """Made-up texts in three alphabets of syllables, with many words that occur once."""
    syllables = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "ung", "ein", "er"], "cc": ["ção", "que", "os", "ar"]}
    rng, rows = random.Random(8), []
    for i in range(600):
        name = list(syllables)[i % 3]
        own = ["".join(rng.choices(syllables[name], k=rng.randint(1, 5))) for _ in range(rng.randint(3, 60))]
        rows.append((i, " ".join(own), name))
    return rows


def test_languages_of_new_texts(spark, three_languages):
    docs = spark.createDataFrame(three_languages, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id < 300")).collect()}
    assert np.mean([found[i].lang_pred == name for i, _, name in three_languages[300:]]) > 0.98
    assert all(0 <= r.score <= 1 for r in found.values())


def test_long_texts_and_rare_languages_are_learned(spark, three_languages):
    texts = {name: " ".join(text for _, text, own in three_languages if own == name) for name in ("aa", "bb", "cc")}
    rows = [(i, texts["aa"] * 3, "aa") for i in range(300)] + [(300 + i, texts["bb"], "bb") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, docs.where("doc_id % 4 > 0"), sample_docs=40).collect()}
    assert all(found[i] == name for i, _, name in rows)


def test_languages_of_odd_documents(spark, three_languages):
    known = spark.createDataFrame(three_languages, "doc_id long, text string, lang string")
    found = identify_languages(odd_documents(spark), known).collect()
    assert len(found) == len(odd_rows())
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {0, 1, 2, 9, None}
    assert all(r.lang_pred == "und" for r in identify_languages(odd_documents(spark), known.limit(0)).collect())
    assert identify_languages(no_documents(spark), known).count() == 0


def test_shuffled_words_are_less_likely(spark):
    rng, rows = random.Random(3), []
    for i in range(400):
        own = [w for _ in range(40) for w in rng.choice([("red", "round", "apple"), ("big", "old", "house"), ("i", "am", "here")])]
        rows.append((i, " ".join(own)))
        if i < 20:
            rng.shuffle(own)
            rows.append((1000 + i, " ".join(own)))
    found = {r.doc_id: r for r in score_likelihood(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i].per_word > found[1000 + i].per_word + 0.5 for i in range(20))
    assert found[0].per_word > -np.log(9) / 2  # far better than the words' frequencies


def test_rare_words_cost_more_than_known_ones_with_the_same_ending(spark):
    common = [f"w{i}" for i in range(768)]
    rows = [(i, " ".join(common)) for i in range(50)]
    rows += [(100 + i, "w1 w2 reading w3 w4") for i in range(20)] + [(200, "w1 w2 plorbing w3 w4")]  # the last is made up
    found = {r.doc_id: r for r in score_likelihood(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[100].log_likelihood - found[200].log_likelihood == pytest.approx(np.log(20), abs=1e-3)


def test_likelihood_of_odd_documents(spark):
    found = score_likelihood(odd_documents(spark)).collect()
    assert len(found) == len(odd_rows())
    assert all((r.per_word is None) == (r.n_words == 0) and r.log_likelihood <= 0 for r in found)
    assert score_likelihood(no_documents(spark)).count() == 0
