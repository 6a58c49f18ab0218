"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np

from panel_analytics.llm import collocations as C
from tests.llm.odd_texts import words


def plain(rows, least, percent, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(found)
            own.update(tuple(found[i:i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    out = []
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in phrases.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        scored = []
        for p, a in phrases.items():
            if inside[p] and 100 * inside[p] >= percent * a:
                continue
            score, _, l, r = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]])
                                 for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up_rows():
    """Texts of few different words, so that many phrases repeat."""
    rng, rows = random.Random(8), []
    vocabulary = words(3, 25) + ["The", "New", "York", "é"]
    for i in range(150):
        text = "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n"]) for _ in range(120))
        rows.append((text + " the new York times" * (i % 3), rng.choice(["de", "en", None, "und"])))
    return rows + [(None, "en"), ("", "fr"), (" . ", None), ("one", "es")] + [("again and again and again", "en")] * 9


def test_equal_to_a_plain_count(spark, monkeypatch):
    rows = made_up_rows()
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], "text string, lang string, n int, id int")
    for top, small in ((2000, C._SMALL), (7, 50)):
        monkeypatch.setattr(C, "_SMALL", small)
        monkeypatch.setattr(C, "_SLICE_BYTES", small)
        found = C.collocations(table, least=6, top=top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(tuple(r) for r in found.collect()) == plain(rows, 6, 80, top)


def test_no_documents(spark):
    assert C.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_quicksort_counts_equal_prefixes(monkeypatch):
    rng = np.random.default_rng(2)
    sequences = [rng.integers(1, 6, 4000).astype(np.uint64) for _ in range(4)]
    for d in range(1, 4):
        sequences[d][(sequences[d - 1] == 0) | (rng.random(4000) < 0.1)] = 0
    n = rng.integers(1, 4, 4000)
    want = Counter()
    for *row, many in zip(*(s.tolist() for s in sequences), n.tolist()):
        for k in range(1, 5):
            if 0 not in row[:k]:
                want[tuple(row[:k])] += many
    for small in (100, 1 << 15):
        monkeypatch.setattr(C, "_SMALL", small)
        found = {tuple(int(s[p]) for s in sequences[:k]): int(c) for k, at, total in C.count_phrases(sequences, n, 40)
                 for p, c in zip(at, total)}
        assert found == {p: c for p, c in want.items() if c >= 40}
