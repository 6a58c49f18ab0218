"""Finds collocations: word pairs, triples and quadruples that belong together.

Every place in the corpus starts a sequence of up to four words.  Equal phrases
are counted by sorting these sequences:

1. Words are counted per language.  A phrase is no more frequent than its rarest
   word, so sequences end before a rare word (a bit table of fixed size tells
   rare words; a wrong answer costs time only).
2. Sequences are sent to tasks by their first two words, after equal ones of a
   task have been added up.  Pairs of very common words are sent by three words,
   so that no pair fills a task, and their counts are added up afterwards.
3. Each task sorts pointers to its sequences with a three-way quicksort on one
   word after another.  The pointers equal to the pivot are the occurrences of a
   phrase.  A part below the least count is given up without sorting it further.

Counts are joined with those of each phrase's parts to score it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panel_analytics.llm.stored import spread, stored
from panel_analytics.llm.words import mix, slices, split_words

LONGEST = 4
LEAST_COUNT, COVERED_PERCENT, TOP = 30, 80, 2000
NO_LANGUAGE = "und"
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]

_SLICE_BYTES = 8 << 20
_FILTER_BITS = 1 << 26
_SMALL = 1 << 15
_PER_TASK = 1_000_000


def _ends_piece(data: np.ndarray) -> np.ndarray:
    """Characters that no phrase crosses: ``.,;:!?`` and 0x0A to 0x0D."""
    table = np.zeros(256, bool)
    table[[*b".,;:!?\n\x0b\x0c\r"]] = True
    return table[data]


def _between_words(data: np.ndarray) -> np.ndarray:
    return _ends_piece(data) | (data == 0x20) | (data == 0x09)


def _language_keys(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    keys = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
                     for lang in coded.dictionary.to_pylist()], np.uint64)
    return keys[coded.indices.to_numpy()]


def _word_ids(words, langs: pa.Array) -> np.ndarray:
    """A 64-bit id for each word of each language, never 0."""
    return np.maximum(mix(words.hash() ^ _language_keys(langs)[words.text_of()]), np.uint64(1))


def _count_words(batches):
    """Distinct words of about ``_SLICE_BYTES`` of text with their counts."""
    for batch in batches:
        for a, b in slices(batch.column("text"), _SLICE_BYTES):
            part = batch.slice(a, b - a)
            words = split_words(part.column("text"), _between_words)
            ids, first, n = np.unique(_word_ids(words, part.column("lang")), return_index=True, return_counts=True)
            data = words.data.tobytes()
            texts = [data[s:e].decode() for s, e in zip(words.start[first].tolist(), words.end[first].tolist())]
            lang = part.column("lang").take(pa.array(words.text_of()[first]))
            yield pa.RecordBatch.from_arrays([lang, pa.array(ids.view(np.int64)), pa.array(texts, pa.string()),
                                              pa.array(n)], ["lang", "id", "word", "n"])


def _frequent_bits(frequent: DataFrame) -> np.ndarray:
    """A table of ``_FILTER_BITS`` bits, those of the frequent words' ids set."""
    places = frequent.select(F.expr(f"id & {_FILTER_BITS - 1}L").alias("bit"))
    rows = places.groupBy(F.expr("shiftright(bit, 6)").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit & 63 AS int)))").alias("bits")).toArrow()
    table = np.zeros(_FILTER_BITS // 64, np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint8)


def _is_frequent(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    at = ids & np.uint64(_FILTER_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _common_pair(common: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.isin(first, common) & np.isin(second, common)


def _sequences(bits: np.ndarray, common: np.ndarray):
    """The word sequences of each slice of text, added up.  ``split`` is the third word of common pairs, else 0."""
    def sequences(batches):
        for batch in batches:
            for a, b in slices(batch.column("text"), _SLICE_BYTES):
                part = batch.slice(a, b - a)
                words = split_words(part.column("text"), _between_words)
                ids = _word_ids(words, part.column("lang"))
                piece = np.cumsum(_ends_piece(words.data))[words.start] + words.text_of() * 2
                keep = _is_frequent(bits, ids)
                columns, follows = [ids], keep
                for k in range(1, LONGEST):
                    follows = follows[:-1] & keep[k:] & (piece[k:] == piece[k - 1:-1]) if len(follows) else follows
                    column = np.zeros(len(ids), np.uint64)
                    column[:len(follows)] = np.where(follows, ids[k:], 0)
                    columns.append(column)
                columns = [column[columns[1] > 0] for column in columns]
                whole = columns[0]
                for column in columns[1:]:
                    whole = mix(whole) + column
                _, first, n = np.unique(mix(whole), return_index=True, return_counts=True)
                order = np.argsort(columns[0][first])  # equal words side by side compress well
                first, n = first[order], n[order]
                columns = [column[first] for column in columns]
                columns.append(np.where(_common_pair(common, *columns[:2]), columns[2], 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column.view(np.int64)) for column in columns] + [pa.array(n)], [*WORDS, "split", "n"])
    return sequences


def _runs(key: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Where runs of equal ``before`` and ``key`` begin."""
    return np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (before[1:] != before[:-1]))))


def count_phrases(words: list[np.ndarray], n: np.ndarray, least: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Phrases that occur ``least`` times: ``(length, a pointer to a sequence with each, counts)``.

    ``words[d]`` holds word ``d`` of each sequence, 0 after its end, and ``n`` how often the sequence occurs.
    """
    found, parts = [], [(np.arange(len(n)), 0)]
    while parts:
        at, depth = parts.pop()
        if depth == len(words) or not len(at) or n[at].sum() < least:
            continue
        key = words[depth][at]
        if len(at) > _SMALL:
            some = np.sort(key[::len(key) // 255 + 1])
            pivot = some[len(some) // 2]
            equal = at[key == pivot]
            parts += [(at[key < pivot], depth), (at[key > pivot], depth)]
            if pivot and (total := n[equal].sum()) >= least:
                found.append((depth + 1, equal[:1], np.array([total])))
                parts.append((equal, depth + 1))
            continue
        run = np.zeros(len(at), np.int64)
        for d in range(depth, len(words)):  # a small part: sort it word by word and drop what is rare
            key = words[d][at]
            order = np.lexsort((key, run))
            at, key, run = at[order], key[order], run[order]
            begin = _runs(key, run)
            total = np.add.reduceat(n[at], begin)
            frequent = (total >= least) & (key[begin] > 0)
            found.append((d + 1, at[begin[frequent]], total[frequent]))
            size = np.diff(np.append(begin, len(at)))
            at, run = at[np.repeat(frequent, size)], np.repeat(np.arange(frequent.sum()), size[frequent])
            if not len(at):
                break
    return found


def _phrases(common: np.ndarray, least: int):
    """Count the phrases of a task's sequences.  Counts of common pairs are those of this task only."""
    def rows(words, at, total, length):
        blank = np.zeros(len(at), np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(words[d][at].view(np.int64) if d < length else blank) for d in range(LONGEST)]
            + [pa.array(total.astype(np.int64))], [*WORDS, "n"])

    def phrases(batches):
        table = pa.Table.from_batches(list(batches) or [pa.RecordBatch.from_pylist([])])
        if not len(table):
            return
        words = [table[name].to_numpy().view(np.uint64) for name in WORDS]
        n = table["n"].to_numpy()
        for length, at, total in count_phrases(words, n, least):
            whole = ~_common_pair(common, words[0][at], words[1][at]) if length == 2 else length > 2
            at, total = (at[whole], total[whole]) if length == 2 else (at, total)
            if length > 1 and len(at):
                yield rows(words, at, total, length)
        split = np.flatnonzero(_common_pair(common, *words[:2]))
        if len(split):
            _, first, group = np.unique(mix(words[0][split] + mix(words[1][split])), return_index=True, return_inverse=True)
            yield rows(words, split[first], np.bincount(group, n[split]), 2)
    return phrases


def _part(start: int, end: int, length: int):
    """Words ``start`` to ``end`` of a phrase of ``length`` words as a phrase of their own."""
    own = [F.col(WORDS[k]) for k in range(start, min(end, length))]
    return [column.alias(name) for column, name in zip(own + [F.lit(0).cast("long")] * LONGEST, WORDS)]


def _length():
    return sum((F.col(name) != 0).cast("int") for name in WORDS)


def _parts(phrases: DataFrame, spans) -> DataFrame:
    """Each phrase with its parts, ``spans(length)`` naming those of a phrase of that length."""
    choice = [F.when(F.col("length") == length, F.array(*[
        F.struct(F.lit(end - start).alias("size"), F.lit(start).alias("start"),
                 F.struct(*_part(start, end, length)).alias("part")) for start, end in spans(length)]))
        for length in range(2, LONGEST + 1) if spans(length)]
    return phrases.withColumn("length", _length()).select("*", F.inline(F.coalesce(*choice))).drop("length")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Phrases with the counts of the two parts at their worst cut."""
    # each cut is two parts; joined with their counts and put together again
    cuts = _parts(phrases, lambda length: [(a, b) for cut in range(1, length) for a, b in ((0, cut), (cut, length))])
    parts = cuts.withColumn("cut", F.when(F.col("start") == 0, F.col("size")).otherwise(F.col("start")))
    known = counts.select(F.struct(*WORDS).alias("part"), F.col("n").alias("part_n"))
    both = parts.join(known, "part").groupBy(*WORDS, "n", "cut").agg(
        F.max(F.when(F.col("start") == 0, F.col("part_n"))).alias("l"),
        F.max(F.when(F.col("start") > 0, F.col("part_n"))).alias("r"))
    score = F.expr("(cast(n AS decimal(19, 0)) * 2000000BD) div (cast(l AS decimal(19, 0)) + r)")
    best = F.min(F.struct(score.alias("score"), F.col("cut"), "l", "r")).alias("best")
    return both.groupBy(*WORDS, F.col("n").alias("a")).agg(best).select(*WORDS, "a", "best.l", "best.r", "best.score")


def _not_covered(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases without a longer one around them that is nearly as frequent."""
    inner = _parts(phrases, lambda length: [(a, b) for a in range(length) for b in range(a + 2, length + 1)
                                            if b - a < length])
    around = inner.groupBy("part").agg(F.max("n").alias("around")).select("part.*", "around")
    covered = F.expr(f"cast(around AS decimal(19, 0)) * 100 >= cast(n AS decimal(19, 0)) * {percent}")
    return phrases.join(around, WORDS, "left").where(F.col("around").isNull() | ~covered).drop("around")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT,
                 top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language in ``docs(text, lang)``.

    Words are lower-cased (``A-Z``) runs of characters other than blanks, tabs,
    line ends and ``.,;:!?``; phrases cross blanks and tabs only.  A phrase
    counts when it occurs ``least`` times.  With ``a`` for its count and
    ``l`` and ``r`` for those of its parts at a cut, its ``score`` is
    2,000,000 a / (l + r), rounded down, at the cut where this is lowest (ties:
    the first cut).  A phrase inside a longer one with at least
    ``covered_percent`` of its count is left out.

    Returns ``lang``, ``rank`` (from 1, by score, count and text), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.  Null
    texts have no words, a null language is ``und``, repeated rows each count,
    and an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    all_words = texts.mapInArrow(_count_words, "lang string, id long, word string, n long").groupBy(
        "lang", "id", "word").agg(F.sum("n").alias("n"))
    frequent = F.col("n") >= least
    counted = stored(all_words.groupBy("lang", F.when(frequent, F.col("id")).alias("id"),
                                       F.when(frequent, F.col("word")).alias("word")).agg(F.sum("n").alias("n")),
                     "collocation-words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    words = counted.where("id IS NOT NULL")

    everything = counted.agg(F.sum("n")).first()[0] or 0
    common = words.where(F.col("n") * 500 > everything).select("id").toArrow()["id"].to_numpy().view(np.uint64)
    tasks = max(spread(spark), everything // _PER_TASK)
    sequences = texts.mapInArrow(_sequences(_frequent_bits(words), common),
                                 ", ".join([*(f"{name} long" for name in WORDS), "split long", "n long"]))
    phrases = stored(
        sequences.repartition(int(tasks), "w1", "w2", "split")
        .mapInArrow(_phrases(common, least), ", ".join([*(f"{name} long" for name in WORDS), "n long"]))
        .groupBy(*WORDS).agg(F.sum("n").alias("n")).where(frequent), "collocation-phrases")

    single = words.select(F.col("id").alias("w1"), *(F.lit(0).cast("long").alias(name) for name in WORDS[1:]), "n")
    scored = _scored(_not_covered(phrases, covered_percent), phrases.unionByName(single))
    in_lang = scored.join(words.select(F.col("id").alias("w1"), "lang"), "w1")
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = in_lang.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top)
    return _with_text(best, words).join(totals, "lang").withColumn(
        "rank", F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")).where(
        F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _with_text(phrases: DataFrame, words: DataFrame) -> DataFrame:
    spelled = phrases.select("*", F.posexplode(F.array(*WORDS)).alias("at", "id")).join(words.select("id", "word"), "id")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"])
    return spelled.groupBy(*phrases.columns).agg(F.array_join(in_order, " ").alias("phrase")).drop("place")
