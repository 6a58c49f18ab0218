"""Repetition, URL, license and decontamination results against plain-Python statements of their rules."""

import re

import pytest

from panel_analytics.llm import repetition
from panel_analytics.llm.decontamination import contained_items
from panel_analytics.llm.licenses import NOTICES, align, scan_licenses
from panel_analytics.llm.repetition import judge_repetition
from panel_analytics.llm.url_rules import judge_urls
from tests.llm.odd_texts import no_documents, odd_documents, odd_rows, sentence, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def covered_by_repeats(found, shortest):
    """Words in repeats of at least ``shortest`` words, and the longest repeat."""
    covered, longest = set(), 0
    for a in range(len(found)):
        for b in range(a + 1, len(found)):
            n = 0
            while b + n < len(found) and found[a + n] == found[b + n]:
                n += 1
            if n >= shortest:
                covered.update(range(a, a + n), range(b, b + n))
                longest = max(longest, n)
    return len(covered), longest


REPEATING = [
    (1, "a a a a a a a a a a a a a a a a"),
    (2, " ".join(words(1, 15) + words(2, 20) + words(1, 15) + words(3, 7) + words(1, 12))),
    (3, "\n".join(["line one here", "  ", "line one here", "other", "line one here ", "other", ""])),
    (4, "x # * $ % & | < > é 日本"),
    (5, " ".join(words(9, 80))),
    (6, " ".join(words(4, 6) * 3 + words(5, 200))),
]


def test_repetition_equals_plain_statement(spark):
    found = {r.doc_id: r for r in judge_repetition(spark.createDataFrame(REPEATING, "doc_id long, text string")).collect()}
    for i, text in REPEATING:
        own, row = WORD.findall(text), found[i]
        lines = [line for line in text.split("\n") if WORD.search(line)]
        in_windows, _ = covered_by_repeats(own, repetition.WINDOW)
        in_passages, longest = covered_by_repeats(own, repetition.SHORTEST_REPEAT)
        assert (row.n_words, row.word_chars) == (len(own), sum(map(len, own)))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert (row.n_repeat_words, row.n_passage_words) == (in_windows, in_passages)
        assert not longest or row.longest_repeat == longest
        assert row.base_failed == (len(own) < 10 or 100 * in_windows > 20 * len(own))
    assert found[5].kept and not found[1].kept and not found[2].kept


def test_repetition_of_odd_documents(spark):
    found = judge_repetition(odd_documents(spark)).collect()
    assert len(found) == len(odd_rows())
    by_id = {r.doc_id: r for r in found}
    assert by_id[0].n_words == by_id[1].n_words == by_id[2].n_words == 0 and not by_id[1].kept
    assert by_id[7].n_words == 30_000 and by_id[7].kept
    assert judge_repetition(no_documents(spark)).count() == 0


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("a.example.org", "", "block"), ("bad", None, "block")]


def plain_verdict(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES
            if p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_rules_equal_plain_statement(spark):
    urls = [f"https://{h}{p}" for h in ("example.org", "www.Example.ORG", "b.a.example.org", "notexample.org", "x.com", "com",
                                        "org", "", "example.org.", "..org")
            for p in ("", "/", "/es/", "/es", "/en/1", "/en/19?q=/es/", "/fr/x#y", "/de/", "?/de/", "/\U0010ffff")]
    urls += [None, "", "no address", "ftp://a.org/x://y/", "://com/de/1", "a\n://com/de/1\n2"] + ["http://x.com/de/1"] * 300
    pages = spark.createDataFrame([(i if i % 7 else None, u, "other", "columns") for i, u in enumerate(urls)],
                                  "page_id long, url string, rule string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge_urls(pages, rules).collect()
    key = lambda row: tuple("" if x is None else str(x) for x in row)
    assert sorted(map(tuple, found), key=key) == sorted(
        ((i if i % 7 else None, *plain_verdict(u)) for i, u in enumerate(urls)), key=key)


def test_url_rules_on_empty_tables(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0)).collect()] == [(1, "a.org", "/", None, "allow")]


def test_licenses_are_found_in_any_text(spark):
    notices = [(name, notice) for name, texts in NOTICES.items() for notice in texts]
    rows = [(i, f"{sentence(i, 40)}\n{notice}.\n{sentence(i + 50, 3000 * (i % 2))}") for i, (_, notice) in enumerate(notices)]
    rows += [(100, sentence(100, 500)), (101, "RELEASED under the (MIT) license"), (102, "é " + "Released under the MIT License. " * 40)]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (name, notice) in enumerate(notices):
        assert found[i].license == name
        best = found[i].notices[0]
        assert best.coverage == 1 and notice.startswith(rows[i][1][best.start:best.end])
    assert found[100].license is None and found[101].license == found[102].license == "MIT"


def test_edited_notices_are_found_when_the_missing_word_stands_elsewhere(spark):
    rows = [(0, f"Distributed under the MIT License. {sentence(1, 300)} released {sentence(2, 50)}"),
            (1, f"version {sentence(3, 300)} Licensed under the Apache License, 2.0 {sentence(4, 50)}"),
            (2, f"released {sentence(5, 300)} under the {sentence(6, 300)} MIT License")]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].license for i in range(3)] == ["MIT", "Apache-2.0", None]
    assert rows[0][1][found[0].notices[0].start:found[0].notices[0].end] == "under the MIT License"


def test_licenses_of_one_family_are_told_apart(spark):
    texts = {
        "This program is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This file is licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "licensed under CC BY 3.0": "CC-BY-3.0",
        "licensed under CC BY 2.5": None,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the 'Software'), to deal in the Software without restriction, including ...": "MIT",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version.": "GPL-3.0",
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
        "version 2.1 of the License, or (at your option) any later version.": "LGPL-2.1",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
    }
    rows = [(i, f"{sentence(i, 60)} {text} {sentence(i + 70, 60)}") for i, text in enumerate(texts)]
    found = {r.doc_id: r.license for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_licenses_of_odd_documents(spark):
    found = scan_licenses(odd_documents(spark)).collect()
    assert len(found) == len(odd_rows()) and not any(r.license for r in found)
    assert scan_licenses(no_documents(spark)).count() == 0


def test_alignment_recurses_between_anchors():
    assert align(list("xabcab"), list("abab")) == [(1, 0), (2, 1), (4, 2), (5, 3)]
    assert align(list("zzz"), list("abc")) == align([], list("abc")) == []


@pytest.mark.parametrize("part_chars", [16_000_000, 500])
def test_decontamination_equals_all_pairs(spark, monkeypatch, part_chars):
    monkeypatch.setattr("panel_analytics.llm.decontamination.PART_CHARS", part_chars)
    items = [(i, sentence(1000 + i, n)) for i, n in enumerate((6, 14, 20, 33, 60, 150))] + [
        (10, None), (11, ""), (12, "only three words"), (1, sentence(1001, 14)), (None, sentence(1003, 33))]
    docs = []
    for i, (_, text) in enumerate(items):
        own = WORD.findall(text or "")
        docs.append((i, " ".join(words(i, 2000) + own + words(i + 50, 900))))
        docs.append((100 + i, " ".join(words(i, 30) + own[:len(own) * 5 // 6] + words(i + 50, 30))))
        docs.append((200 + i, " ".join(own[:len(own) // 2] + words(i + 50, 30))))
    docs += [(300, "Only three\twords"), (301, None), (302, ""), (None, items[3][1])]

    def shingle_set(text):
        own = WORD.findall((text or "").lower())
        return {tuple(own[i:i + 5]) for i in range(len(own) - 4)} or ({tuple(own)} if own else set())

    sets = [(i, shingle_set(text)) for i, text in items]
    want = []
    for d, text in docs:
        own = shingle_set(text)
        want += [(d, i, len(s), len(s & own)) for i, s in sets if s and 100 * len(s & own) >= 75 * len(s)]
    found = contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)[:4]) for r in found.collect())


def test_every_item_of_five_to_eight_words_is_found(spark):
    items = [(i, sentence(i, 5 + i % 4)) for i in range(4000)]
    docs = [(i, " ".join([sentence(9000 + i, 80), *(text for _, text in items[i::40]), sentence(9100 + i, 80)])) for i in range(40)]
    found = contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} >= {(i % 40, i) for i in range(4000)}


def test_decontamination_of_odd_documents(spark):
    items = spark.createDataFrame([(1, sentence(1, 12))], "item_id long, text string")
    found = contained_items(odd_documents(spark), items).collect()
    assert sorted(r.doc_id or -1 for r in found) == [-1, 5, 5, 6]
    assert contained_items(no_documents(spark), items).count() == contained_items(odd_documents(spark), items.limit(0)).count() == 0
