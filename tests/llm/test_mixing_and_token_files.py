"""Source mixing keeps to its weights; token files give back exactly what was written."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panel_analytics.llm import range_coder
from panel_analytics.llm.jobs import word_tokenizer
from panel_analytics.llm.mixing import mix_sources, schedule
from panel_analytics.llm.token_files import read_token_files, write_token_files
from tests.llm.odd_texts import no_documents, odd_documents, odd_rows


def test_schedule_stays_within_one_block_of_the_weights(spark):
    weights = {"a": 0.5, "b": 0.3, "c": 0.15, "d": 0.05}
    rows = schedule(spark.createDataFrame(list(weights.items()), "source string, weight double"), 200).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(200))
    for name, weight in weights.items():
        served = np.cumsum([r.source_key == f"={name}" for r in rows])
        assert np.abs(served - weight * np.arange(1, 201)).max() < 1


def test_every_document_gets_a_slot_between_release_and_deadline(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("if(id % 3 = 0, 'hot', concat('s', id % 7))").alias("source"),
                                    F.expr("repeat('x', cast(id % 50 as int))").alias("text"))
    rows = mix_sources(docs, block_chars=500).collect()
    assert sorted(r.doc_id for r in rows) == list(range(4000))
    assert all(r.mix.release <= r.mix.slot < r.mix.deadline for r in rows)
    blocks = {(r.source, r.mix.block): r.mix.slot for r in rows}
    assert len(set(blocks.values())) == len(blocks)
    text_before = {}
    for r in sorted(rows, key=lambda r: (r.source, r.mix.place, len(r.text))):
        assert r.mix.place == text_before.get(r.source, 0) and r.mix.block == r.mix.place // 500
        text_before[r.source] = r.mix.place + len(r.text)


def test_long_sequences_keep_to_the_exact_weights(spark):
    weights = {"a": 2 ** 0.5, "b": 3 ** 0.5, "c": 0.1234567, "d": 0.0321}
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.expr("if(id % 2 = 0, 'a', if(id % 40 = 1, 'c', 'b'))").alias("source"),
                                    F.lit("x" * 10).alias("text"))
    rows = mix_sources(docs, spark.createDataFrame(list(weights.items()), "source string, weight double"), block_chars=10).collect()
    assert len(rows) == len({r.mix.slot for r in rows}) == 8000
    for r in rows:
        share = weights[r.source] / sum(weights.values())
        assert r.mix.block / share - 1.001 < r.mix.slot < (r.mix.block + 1) / share + 0.001


def _served_in_turn(weights, slots):
    """Plain earliest deadline first: the source served in each slot, sources in the order of ``weights``."""
    total, served, turns = sum(weights), [0] * len(weights), []
    for slot in range(slots):
        open_blocks = [(-(-(n + 1) * total // w), s) for s, (n, w) in enumerate(zip(served, weights)) if n * total // w <= slot]
        turns.append(min(open_blocks)[1])
        served[turns[-1]] += 1
    return turns


@pytest.mark.parametrize("weights", [[500, 300, 150, 50], [7001, 2996, 2, 1], [9000, 900, 97, 3]])
def test_schedule_equals_serving_slot_after_slot(spark, weights):
    named = spark.createDataFrame([(f"s{i}", float(w)) for i, w in enumerate(weights)], "source string, weight double")
    rows = schedule(named, 25_000).orderBy("slot").collect()
    assert [int(r.source_key[2:]) for r in rows] == _served_in_turn(weights, 25_000)


def test_very_small_weights(spark):
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.expr("array('a', 'b', 'rare')[id % 3]").alias("source"), F.lit("x" * 10).alias("text"))
    weights = spark.createDataFrame([("a", 0.6), ("b", 0.4), ("rare", 1e-8)], "source string, weight double")
    rows = mix_sources(docs, weights, block_chars=10).collect()
    assert len(rows) == len({r.mix.slot for r in rows}) == 60
    assert all(r.mix.release <= r.mix.slot < r.mix.deadline for r in rows)


def test_mixing_odd_documents(spark):
    found = mix_sources(odd_documents(spark)).collect()
    assert len(found) == len(odd_rows()) and all(r.mix.slot is not None for r in found)
    weights = spark.createDataFrame([("s1", 3.0), ("s1", 1.0), ("s2", None), ("unused", 5.0), (None, -1.0)], "source string, weight double")
    assert mix_sources(odd_documents(spark), weights).count() == len(odd_rows())
    clashing = odd_documents(spark).withColumns({c: F.lit(1) for c in ("_place", "_block", "slot", "source_key", "weight", "piece")})
    assert mix_sources(clashing).columns == [*clashing.drop("mix").columns, "mix"]
    assert mix_sources(no_documents(spark)).count() == mix_sources(no_documents(spark), weights).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 255, 513, 5000, 70_001])
def test_coded_ids_come_back(n):
    random_ = np.random.default_rng(n)
    for ids in (random_.integers(0, range_coder.MOST_IDS, n), random_.zipf(1.3, n) % 50_000, np.full(n, 7), np.arange(n) % 5):
        assert np.array_equal(range_coder.decode(range_coder.encode(ids)), ids)


def test_repeating_ids_take_little_room_and_damage_is_noticed():
    ids = np.tile(np.random.default_rng(1).integers(0, 40_000, 500), 100)
    block = bytearray(range_coder.encode(ids))
    assert len(block) < len(ids) // 2
    block[len(block) // 2] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode(bytes(block))
    with pytest.raises(ValueError):
        range_coder.encode(np.array([range_coder.MOST_IDS]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_the_tokenizers_ids(spark, scratch, name, monkeypatch):
    monkeypatch.setattr("panel_analytics.llm.token_files.BLOCK_IDS", 1000)
    texts = ["It's 12 o'clock, isn't it?", None, "", " \n", "été İstanbul <|endoftext|> a<|ENDOFTEXT|>b", "word " * 3000,
             "日本語 \U0001f600!", "tab\tand\x0bmore\x1fend", "don't 'S 3.14"] * 3
    rows = [(i * 7 % 27, text, "clash") for i, text in enumerate(texts)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        definition = file.read()
    path = f"{scratch}/files"
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, part string"), path, definition, 2)
    found = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    sums = {r.doc_id: r.ids_crc32 for r in read_token_files(spark, path, with_ids=False).collect()}
    tokenizer, start = Tokenizer.from_str(definition), 0
    for i, text, _ in sorted(rows, key=lambda row: row[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[i].start, found[i].n_tokens, found[i].ids) == (start, len(ids), ids)
        assert sums[i] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_odd_documents(spark, scratch):
    write_token_files(odd_documents(spark), f"{scratch}/odd", word_tokenizer(), 2)
    found = read_token_files(spark, f"{scratch}/odd").orderBy("start").collect()
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i) and len(ids) == len(odd_rows())
    write_token_files(no_documents(spark), f"{scratch}/none", word_tokenizer(), 2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
