"""Language identification: words first, then ever shorter character n-grams.

A known word is scored by its log frequency in each language.  An unseen word
is scored by its parts: from each of its places the longest known n-gram, of
five down to one byte, gives the log frequencies.  The model is fitted on a
bounded sample of labelled texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panel_analytics.llm.words import mix, not_letter, slices, split_words

SAMPLE_DOCS = 6000     # labelled texts that the model is fitted on, the same number of each language
SAMPLE_CHARS = 5000    # of a text that the model learns from, a passage of longer ones
LONGEST_GRAM = 5
LEAST_COUNT = 3        # of a word or n-gram that the model keeps
UNKNOWN = "und"
_FILTER_BITS = 22


class _Table:
    """Log frequencies of keys in each language."""

    def __init__(self, keys: np.ndarray, language: np.ndarray, times: np.ndarray, n_languages: int):
        self.keys, which = np.unique(keys, return_inverse=True)
        counts = np.bincount(which * n_languages + language, times, len(self.keys) * n_languages)
        counts = counts.reshape(len(self.keys), n_languages)
        often = counts.sum(1) >= LEAST_COUNT
        self.keys, counts = self.keys[often], counts[often]
        total = np.bincount(language, times, n_languages) + 0.5 * (len(self.keys) + 1)
        self.scores = np.log((counts + 0.5) / total).astype(np.float32)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are known (their places), and their rows of ``scores``."""
        hit = np.flatnonzero(self.maybe[keys >> np.uint64(64 - _FILTER_BITS)])
        row = np.searchsorted(self.keys, keys[hit])
        right = self.keys[np.minimum(row, len(self.keys) - 1)] == keys[hit] if len(self.keys) else np.zeros(len(hit), bool)
        return hit[right], row[right]


def _places(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of some words: its word, its place and how many bytes the word has from there."""
    length = end - start
    word = np.repeat(np.arange(len(length)), length)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    return word, start[word] + nth, length[word] - nth


def _gram(words, at: np.ndarray, size: int) -> np.ndarray:
    return mix(words.eight_bytes(at, size) + np.uint64(size << 56))


class LanguageModel:
    """Per-language log frequencies of words and n-grams, learned from labelled texts."""

    def __init__(self, texts: pa.Array, languages: np.ndarray):
        self.names, label = np.unique(languages.astype(str), return_inverse=True)
        words = split_words(texts, not_letter)
        label, n = label[words.text_of()], len(self.names)
        hashes = words.hash()  # from here on, each word of a language once, with its count
        _, first, times = np.unique(mix(hashes + label.astype(np.uint64)), return_index=True, return_counts=True)
        label = label[first]
        self.words = _Table(hashes[first], label, times, n)
        word, at, left = _places(words.start[first], words.end[first])
        self.grams = {}
        for size in range(LONGEST_GRAM, 0, -1):
            own = word[left >= size]
            self.grams[size] = _Table(_gram(words, at[left >= size], size), label[own], times[own], n)

    def score(self, words) -> np.ndarray:
        """One row for each word, one column for each language."""
        out = np.zeros((len(words.start), len(self.names)), np.float32)
        known, row = self.words.find(words.hash())
        out[known] = self.words.scores[row]
        seen = np.zeros(len(out), bool)
        seen[known] = True
        unseen = np.flatnonzero(~seen)
        word, at, left = _places(words.start[unseen], words.end[unseen])
        parts = np.bincount(word, minlength=len(unseen)).astype(np.float32)
        for size, table in self.grams.items():
            long = np.flatnonzero(left >= size)
            found, row = table.find(_gram(words, at[long], size))
            found = long[found]
            for language in range(len(self.names)):
                out[unseen, language] += np.bincount(word[found], table.scores[row, language], len(unseen)) / parts
            rest = np.ones(len(word), bool)
            rest[found] = False
            word, at, left = word[rest], at[rest], left[rest]
        return out


def _identify(model: LanguageModel):
    def identify(batches):
        for batch in batches:
            for lo, hi in slices(batch.column("text")):
                texts = batch.column("text").slice(lo, hi - lo)
                words = split_words(texts, not_letter)
                scores, some = model.score(words), words.counts() > 0
                for i in np.flatnonzero(some).tolist():  # without ASCII letters there may be none at all
                    own = words.data[words.start[words.first[i]]:words.end[words.first[i + 1] - 1]]
                    if own[0] >= 0x80 and not ((own | 0x20) - np.uint8(97) < 26).any():
                        some[i] = any(map(str.isalpha, texts[i].as_py()))
                total = np.zeros((hi - lo, max(1, len(model.names))))
                if some.any() and len(model.names):
                    has = words.counts() > 0
                    total[has] = np.add.reduceat(scores, words.first[:-1][has], 0, np.float64)
                chance = np.exp(total - total.max(1, keepdims=True))
                chance /= chance.sum(1, keepdims=True)
                some &= len(model.names) > 0
                best = total.argmax(1)
                names = [str(model.names[k]) if ok else UNKNOWN for k, ok in zip(best.tolist(), some.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, hi - lo), pa.array(names, pa.string()),
                     pa.array(np.where(some, chance.max(1), 0.0))], ["id", "lang_pred", "score"])
    return identify


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Predict the language of every text of ``docs``, learning from those of ``labelled``.

    ``labelled`` has the id, text and language; about ``sample_docs`` of its
    texts are used, equally many of each language (at least 20), chosen by a hash
    of the id.  Of a long text a passage of ``SAMPLE_CHARS`` characters is used,
    wherever in the text it stands.  Returns the id, ``lang_pred``
    (one of the learned languages) and ``score``, its probability.

    A null text and one without a letter get ``und`` and score 0, as do all
    texts if nothing was learned.  Ties go to the first language in
    alphabetical order.  Repeated rows are treated alike, null ids stay null,
    and an empty table gives an empty result.
    """
    known = labelled.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                            F.col(lang_col).alias("lang")).where((F.length("text") > 0) & F.col("lang").isNotNull())
    of_each = max(20, sample_docs // max(1, known.select("lang").distinct().count()))
    in_lang = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = known.select("id", "lang").withColumn("nth", F.row_number().over(in_lang)).where(F.col("nth") <= of_each)
    start = F.pmod(F.xxhash64("id"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    sample = known.join(F.broadcast(chosen.drop("nth")), ["id", "lang"], "left_semi").select(
        "id", "lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text")).toArrow().sort_by([("id", "ascending")])
    model = LanguageModel(sample.column("text"), sample.column("lang").to_numpy(zero_copy_only=False))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_identify(model), "id long, lang_pred string, score double").withColumnRenamed("id", id_col)
