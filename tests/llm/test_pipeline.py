"""All stages of the corpus pipeline on made-up documents."""

import pytest

import corpus_pipeline
from tests.llm.odd_texts import no_documents, odd_documents, odd_rows, sentence

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture()
def tables(spark, scratch):
    """Documents with toxic ones, near copies, benchmark items and odd rows, and the tables the stages read."""
    rows = [(i, sentence(i, 60), f"s{i % 3}") for i in range(60)]
    rows += [(100 + i, f"{sentence(100 + i, 50)} zorkle", "s1") for i in range(30)]         # zorkle is a made-up insult
    rows += [(200 + i, f"{sentence(i, 60)} end", "s2") for i in range(10)]                  # near copies of 0 to 9
    rows += [(300 + i, f"{sentence(300 + i, 40)} {sentence(900 + i, 20)}", "s0") for i in range(5)]  # hold items
    rows += [(400, None, None), (401, "", "s1"), (None, sentence(500, 20), None), (402, sentence(501, 5000), "s1")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(100 <= i < 120)) for i in [*range(40), *range(100, 120)]], "doc_id long, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([(i, sentence(900 + i, 20)) for i in range(5)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    return scratch


def test_each_stage_removes_its_own_documents(spark, tables):
    found = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in found} == {*range(60), 400, 401, 402, None} and len(found) == 64
    assert sorted(r.start for r in found)[0] == 0 and all(r.n_tokens > 0 for r in found)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, tables, name, stage):
    docs = odd_documents(spark).drop("mix")
    found = stage(spark, docs, tables)
    if name != "token files":
        assert found.columns == docs.columns
    ids = sorted((r.doc_id for r in found.collect()), key=str)
    copies = {6} if name == "near duplicates" else set()
    assert ids == sorted((row[0] for row in odd_rows() if row[0] not in copies), key=str)
    assert stage(spark, no_documents(spark).drop("mix"), tables).count() == 0
