"""Quality rules on repetition, with a suffix array of each document's words.

Sorting a document's suffixes puts equal passages next to each other, and the
longest common prefix of neighbours is the longest repeat that starts there.
The spans of all repeats of ten words or more together give the repeated share
of a document.  Only documents in which some five words occur twice are sorted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics.llm.words import Words, mix, shingles, slices, split_words

WINDOW = 5
SHORTEST_REPEAT = 10        # words that count as a passage
MOST_REPEATED_PERCENT = 15  # of a document's words, in repeated passages
LONGEST_REPEAT = 100        # words
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_SPACES = b" \t\n\x0b\x0c\r"


def _groups(order_key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys, and for each ordered place the first place with an equal key."""
    order = np.argsort(order_key, kind="stable")
    ordered = order_key[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    return order, np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))


def suffix_ranks(symbols: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Each suffix's place among all sorted suffixes, by prefix doubling.

    ``end[i]`` is where the text of symbol ``i`` ends; a suffix stops there.
    Only suffixes that are still tied are sorted again with twice the length.
    """
    n = len(symbols)
    rank = np.empty(n, np.int64)
    order, first = _groups(symbols)
    rank[order] = first
    tied = order[np.bincount(first, minlength=n)[first] > 1]
    length = 1
    while len(tied):
        beyond = tied + length
        follows = np.where(beyond < end[tied], rank[np.minimum(beyond, n - 1)] + 1, 0)
        order, first = _groups(rank[tied] * (n + 1) + follows)
        tied = tied[order]
        base = rank[tied]
        group = np.concatenate(([True], base[1:] != base[:-1]))
        begin = np.maximum.accumulate(np.where(group, np.arange(len(tied)), 0))
        rank[tied] = base + first - begin
        tied = tied[np.bincount(first, minlength=len(tied))[first] > 1]
        length *= 2
    return rank


def _common_prefix(symbols: np.ndarray, end: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, by bisection over range hashes."""
    factor = 0x9E3779B97F4A7C15
    powers = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(symbols), factor, np.uint64))))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(symbols * powers[:-1])))
    low, high = np.zeros(len(a), np.int64), np.minimum(end[a] - a, end[b] - b)
    left, right = np.minimum(a, b), np.maximum(a, b)
    shift = powers[right - left]
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = (sums[left + middle] - sums[left]) * shift == sums[right + middle] - sums[right]
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def _covered(start: np.ndarray, length: np.ndarray, n: np.ndarray | int) -> np.ndarray:
    """Which of ``n`` places lie in a span."""
    edges = np.bincount(start, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    return np.cumsum(edges)[:n] > 0


def repeated_passages(symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For consecutive texts of ``counts`` words: the words in repeated passages and the longest repeat."""
    text = np.repeat(np.arange(len(counts)), counts)
    end = np.cumsum(counts)[text]
    own = mix(symbols + text.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))  # texts share no symbol
    order = np.empty(len(own), np.int64)
    order[suffix_ranks(own, end)] = np.arange(len(own))
    near = np.flatnonzero(own[order[1:]] == own[order[:-1]])
    common = _common_prefix(own, end, order[near], order[near + 1])
    repeat = np.zeros(len(own), np.int64)
    np.maximum.at(repeat, order[near], common)
    np.maximum.at(repeat, order[near + 1], common)
    longest = np.zeros(len(counts), np.int64)
    np.maximum.at(longest, text, repeat)
    start = np.flatnonzero(repeat >= SHORTEST_REPEAT)
    covered = _covered(start, repeat[start], len(own))
    return np.bincount(text[covered], minlength=len(counts)), longest


def _window_words(words: Words) -> np.ndarray:
    """For each text, how many words lie in five-word windows that the text holds more than once."""
    hashes, begin = shingles(words, WINDOW)
    many = np.diff(begin)
    text = np.repeat(np.arange(len(many)), many)
    _, which, times = np.unique(mix(hashes + text.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)),
                                return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    start = words.first[text[again]] + again - begin[text[again]]
    covered = _covered(start, np.full(len(start), WINDOW), len(words.start))
    return np.bincount(words.text_of()[covered], minlength=len(many))


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])


def _measure(batches):
    for batch in batches:
        for lo, hi in slices(batch.column("text")):
            words = split_words(batch.column("text").slice(lo, hi - lo), lower=False)
            counts, bounds, n = words.counts(), words.bounds, words.bounds[-1]
            data = words.data[:n]
            spaces = _per_text((data == 0x20) | ((data - np.uint8(9)) < 5), bounds)
            chars = _per_text(data & 0xC0 != 0x80, bounds)
            raw, repeated_lines = data.tobytes(), []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                lines = [line for line in raw[a:b].split(b"\n") if line.strip(_SPACES)]
                repeated_lines.append(len(lines) - len(set(lines)))
            window_words = _window_words(words)
            passage_words, longest = np.zeros(hi - lo, np.int64), np.zeros(hi - lo, np.int64)
            some = window_words > 0
            if some.any():
                passage_words[some], longest[some] = repeated_passages(
                    words.hash()[np.repeat(some, counts)], counts[some])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(lo, hi - lo)] + [pa.array(np.asarray(x, np.int64)) for x in (
                    counts, chars - spaces, _per_text(_SYMBOLS[data], bounds), repeated_lines, window_words,
                    passage_words, longest)],
                ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "n_passage_words", "longest_repeat"])


def judge_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every document's repetition and say whether to keep it.

    Returns the id, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words in five-word windows found
    more than once), ``n_passage_words`` (words in repeated passages of ten
    words or more), ``longest_repeat`` (words), ``base_failed`` (fewer than ten
    words, or over 20 % of them in repeated windows) and ``kept`` (the base
    rules hold, repeated passages cover at most 15 % and none exceeds 100 words).

    Words are runs of anything but ASCII white space, compared as they are.
    Null and blank texts have no words and are not kept.  Repeated rows are
    judged alike, null ids stay null, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    measured = texts.mapInArrow(_measure, "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                          "n_repeat_words long, n_passage_words long, longest_repeat long")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumnRenamed("id", id_col).withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (100 * F.col("n_passage_words") <= MOST_REPEATED_PERCENT * F.col("n_words"))
        & (F.col("longest_repeat") <= LONGEST_REPEAT))
