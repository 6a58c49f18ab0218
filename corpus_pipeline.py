"""From raw documents to token files for training, in five stages.

Every stage takes the documents that the one before it kept and returns those
it keeps; the last one writes token files and returns a line for each document.

Stages decide by ``doc_id``: rows that repeat an id are copies of one document,
which stay or go together, and a row without an id always stays.  Null and empty
texts, null sources and extra columns are allowed everywhere, and an empty table
passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panel_analytics.llm.decontamination import contained_items
from panel_analytics.llm.jobs import END_ID, TOXIC_FROM, word_tokenizer
from panel_analytics.llm.mixing import mix_sources
from panel_analytics.llm.near_duplicates import near_duplicates
from panel_analytics.llm.token_files import read_token_files, write_token_files
from panel_analytics.llm.toxicity import score_toxicity
from panel_analytics.session import new_run_dir, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents without toxic words.  All labels are learned from."""
    scores = score_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.join(scores.where(F.col("score") >= TOXIC_FROM), "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    return docs.join(near_duplicates(docs).where(~F.col("kept")), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return docs.join(contained_items(docs, items), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document, stored in an order that serves the sources by weight."""
    return mix_sources(docs).orderBy("mix.slot", "mix.place").drop("mix")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids in their stored order; return each one's place in the files.

    Documents that do not come straight from files are ordered by id.
    """
    stored_order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")] if docs.inputFiles() else None
    path = new_run_dir(spark, "token-files")
    write_token_files(docs, path, word_tokenizer(), END_ID, stored_order)
    return read_token_files(spark, path, with_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder, each written as Parquet and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
