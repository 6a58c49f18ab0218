"""The corpus operators bound to the stored tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panel_analytics.llm.collocations import collocations
from panel_analytics.llm.decontamination import contained_items
from panel_analytics.llm.language_id import identify_languages
from panel_analytics.llm.licenses import scan_licenses
from panel_analytics.llm.main_text import extract_main_text
from panel_analytics.llm.mixing import mix_sources
from panel_analytics.llm.near_duplicates import near_duplicates
from panel_analytics.llm.pseudo_likelihood import score_likelihood
from panel_analytics.llm.repetition import judge_repetition
from panel_analytics.llm.token_files import read_token_files, write_token_files
from panel_analytics.llm.toxicity import score_toxicity
from panel_analytics.llm.url_rules import judge_urls
from panel_analytics.session import new_run_dir, table_path

TOXIC_FROM = 0.7
END_ID = 2  # follows each document in token files


def word_tokenizer(folder: str | None = None) -> str:
    """Definition of the lower-case word tokenizer in ``folder`` (unless given, the one ``TOKENIZER_DIR`` names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(id_col: str, folds: int):
    """A fixed fold of each document, from a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the documents (``held_out``) is never learned from."""
    labels = _table(spark, data_dir, "labels").where(_fold("doc_id", 3) != 1)
    scores = score_toxicity(_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items found."""
    return contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a sequence that mixes the sources by weight."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "mix.*")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to files, read these back and sum them up per document."""
    path = new_run_dir(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), path, word_tokenizer(), END_ID)
    return read_token_files(spark, path, with_ids=False)


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's repetition figures and whether to keep it."""
    return judge_repetition(_table(spark, data_dir, "documents"))


#: Host, path and verdict of the address rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, the rule that fits best and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, data_dir, "pages"), rules)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; a fifth of the documents (``held_out``) is never learned from."""
    docs = _table(spark, data_dir, "documents")
    found = identify_languages(docs, docs.where(_fold("doc_id", 5) != 0))
    return found.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's license notices."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pseudo-likelihood under a network trained on all documents."""
    return score_likelihood(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's strongest collocations in all documents."""
    return collocations(_table(spark, data_dir, "documents"))
