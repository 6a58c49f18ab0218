"""Spelling variants against a comparison of all pairs of words."""

import random

from panel_analytics.llm import spelling as S
from tests.llm.odd_texts import no_documents, odd_documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_all_pairs(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    def root(w):
        while form[w]:
            w = form[w]
        return w
    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def edited(rng, word):
    at, letter = rng.randrange(len(word) + 1), rng.choice("abé")
    return rng.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1:], word[:at] + letter + word[at + 1:]])


def test_equal_to_all_pairs(spark, monkeypatch):
    rng, words = random.Random(4), set()
    for _ in range(60):
        base = "".join(rng.choice("abé") for _ in range(rng.randint(7, 14)))
        words |= {base} | {edited(rng, base) for _ in range(12)}
        words |= {edited(rng, w) for w in rng.sample(sorted(words), 5)}
    counts = {w: rng.choice([2, 3, 20, 30, 300]) for w in words if len(w) >= 7}
    counts["aaaaaaaa"], counts["aaaaaaaaa"], counts["aaaaaaaaaa"] = 2, 25, 300  # runs of one letter
    table = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int")
    rows = table.selectExpr("explode(array_repeat(word, n)) AS word")
    for tile in (S.TILE, 4):  # also blocks that fill several tiles
        monkeypatch.setattr(S, "TILE", tile)
        found = S.spelling_variants(rows)
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert {tuple(r) for r in found.collect()} == by_all_pairs(counts)


def test_rare_short_and_missing_words_are_left_out(spark):
    rows = [("letters",), ("letters",), ("lettres",), ("short",), ("short",), (None,), (None,), ("x" * 3000,), ("x" * 3000,)]
    found = {r.word: r for r in S.spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert set(found) == {"letters", "x" * 3000}
    assert found["letters"].root == "letters" and found["letters"].n == 2 and found["letters"].form is None


def test_words_of_odd_documents(spark):
    rows = spark.createDataFrame([(1, "Été-ÉTÉ x1Y")], "doc_id long, text string")
    assert [r.word for r in S.text_words(rows).collect()] == ["Été", "ÉtÉ", "x", "y"]
    assert S.spelling_variants(S.text_words(odd_documents(spark))).count() == 0
    assert S.spelling_variants(S.text_words(no_documents(spark))).count() == 0
