"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np

from panel_analytics.llm import near_duplicates as N
from panel_analytics.llm.components import components
from tests.llm.odd_texts import no_documents, odd_documents, odd_rows, words


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < 5:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)}


def groups_by_all_pairs(rows):
    sets = [(i, shingle_set(text)) for i, text in rows if i is not None]
    parent = {i: i for i, _ in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, (i, one) in enumerate(sets):
        for j, other in sets[:a]:
            if one and 100 * len(one & other) >= 75 * len(one | other):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    return {i: top(i) for i in parent}


def edited(base, rng, edits):
    own = list(base)
    for _ in range(edits):
        own[rng.randrange(len(own))] = rng.choice(["new", "other", "words"])
    return " ".join(own)


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 16)  # several blocks for each cluster
    rng, rows = random.Random(5), []
    for group in range(6):
        base = words(group, 120)
        rows += [(len(rows) + k, edited(base, rng, k % 5)) for k in range(20)]
    rows += [(len(rows) + k, " ".join(words(100 + k, 60))) for k in range(30)]
    rng.shuffle(rows)
    found = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_all_pairs(rows)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingle_set(text)) for i, text in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_texts_that_share_boilerplate_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 16)  # several blocks for each band
    notice, rng = words(900, 70), random.Random(8)
    rows = [(k, " ".join(notice + words(1000 + k, 50))) for k in range(300)]
    rows += [(300 + k, edited(rows[k][1].split(), rng, 2)) for k in (7, 8)]
    signed = spark.createDataFrame(rows, "id long, text string").mapInArrow(N.sign, N.SIGNED)
    bands = [band for row in signed.collect() for band in row.bands]
    assert len(bands) - len(set(bands)) > 300  # the notice alone makes bands meet
    links = {(max(r), min(r)) for r in N.likely_links(signed, 75).collect()}
    assert links == {(307, 7), (308, 8)}
    found = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_all_pairs(rows)


def test_texts_of_one_id_belong_together(spark):
    one, other = " ".join(words(1, 30)), " ".join(words(2, 30))
    rows = [(3, one), (4, other), (5, one), (5, other), (6, "alone")]
    found = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(3, 3), (4, 3), (5, 3), (6, 6)}


def test_odd_documents(spark):
    found = N.near_duplicates(odd_documents(spark)).collect()
    rows = odd_rows()
    assert len(found) == len(rows)
    want = groups_by_all_pairs([row[:2] for row in rows])
    assert all(r.component_id == want[r.doc_id] for r in found if r.doc_id is not None)
    assert all(r.component_id is None and r.kept for r in found if r.doc_id is None)
    assert want[6] == 5


def test_no_documents(spark):
    found = N.near_duplicates(no_documents(spark))
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"] and found.count() == 0


def test_signatures_estimate_similarity():
    random_ = np.random.default_rng(3)
    values = random_.integers(0, 1 << 63, 1500, dtype=np.uint64)
    one, other = np.sort(values[:1000]), np.sort(values[250:1250])  # 750 of 1250 in common
    signature = N.minhash(np.concatenate([one, other]), np.array([0, 1000, 2000]), 1000)
    assert abs((signature[:, 0] == signature[:, 1]).mean() - 0.6) < 0.06


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
