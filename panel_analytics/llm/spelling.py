"""Groups spelling variants: words that differ by one inserted, deleted or replaced letter.

Comparing every word with every other is out of reach for a large vocabulary.
A single edit leaves two thirds of a word as they are, so near words share a
block: the shorter word is cut into three pieces, and words whose pieces agree
but for one meet in the block of the two others.  Pieces before the edit are
counted from the front, those after it from the back.

Inside the blocks the letters of each word are counted.  The product of two
letter-count matrices gives the squared distances of all their words at once,
and one edit moves a word by at most two.  The few pairs that remain are
compared letter by letter.  Products are taken in tiles of ``TILE`` words, so a
large block needs time but no memory, and small blocks share a tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics.llm.stored import stored

LETTERS = r"[a-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH, LEAST_COUNT, TIMES = 7, 2, 10
TILE = 384
_BINS = 32
_TILE_BYTES = 1 << 23


def text_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for each run of Latin letters in ``text``, with ``A-Z`` lower-cased.

    A null or empty text has none.
    """
    return docs.select("doc_id", F.explode(F.regexp_extract_all(
        F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))).alias("word"))


def _blocks(words: DataFrame) -> DataFrame:
    """Each word with the blocks it belongs to, as the shorter word of a pair and as the longer one."""
    def pieces(shorter):
        cut, rest = F.floor(shorter / 3).cast("int"), F.floor(shorter * 2 / 3).cast("int")
        front = lambda length: F.substring("word", F.lit(1), length)
        back = lambda length: F.substring("word", F.length("word") - length + 1, length)
        middle_front = F.substring("word", cut + 1, rest - cut)
        middle_back = F.substring("word", F.length("word") - (shorter - cut) + 1, rest - cut)
        kept = [(middle_back, back(shorter - rest)), (front(cut), back(shorter - rest)), (front(cut), middle_front)]
        return [F.struct(shorter.alias("shorter"), F.lit(edited).cast("byte").alias("edited"),
                         F.xxhash64(shorter, F.lit(edited), *parts).alias("block"))
                for edited, parts in enumerate(kept)]
    own, longer = pieces(F.length("word")), pieces(F.length("word") - 1)
    return words.select("word", "n", F.inline(F.array(*own, *longer)))


def _cuts(block: np.ndarray, widest: int) -> list[tuple[int, int, int, int]]:
    """Row ranges ``(from, to, from, to)`` to multiply, so that each pair within a block is met once."""
    most = max(2, min(TILE, _TILE_BYTES // widest))
    ends = np.append(np.flatnonzero(block[1:] != block[:-1]) + 1, len(block))
    out, at = [], 0
    while at < len(block):
        end = int(ends[np.searchsorted(ends, at, "right")])
        if end - at > most:  # one large block: all pairs of its tiles
            starts = range(at, end, most)
            out += [(a, min(a + most, end), b, min(b + most, end)) for a in starts for b in starts if b >= a]
        else:                # as many whole blocks as fit
            end = int(ends[np.searchsorted(ends, at + most, "right") - 1])
            out.append((at, end, at, end))
        at = end
    return out


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first letters two rows share."""
    differ = np.ones((len(a), a.shape[1] + 1), bool)
    np.not_equal(a, b, out=differ[:, :-1])
    return differ.argmax(1)


class _Letters:
    """Words as rows of one-byte letters, aligned to the front and to the back, and their letter counts."""

    def __init__(self, words: pa.Array, width: int):
        self.length = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        data = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)
        row = np.repeat(np.arange(len(words)), self.length)
        first = np.cumsum(self.length) - self.length
        place = np.arange(len(data)) - first[row]
        self.front = np.zeros((len(words), width), np.uint8)
        self.back = np.zeros_like(self.front)
        self.front[row, place] = data
        self.back[row, self.length[row] - 1 - place] = data
        self.counts = np.bincount(row * _BINS + data % _BINS, minlength=len(words) * _BINS).reshape(
            -1, _BINS).astype(np.float32)
        self.square = (self.counts ** 2).sum(1)


def _near(x: _Letters, y: _Letters, same: bool, bx, by, shorter, edited) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``x`` and ``y`` that share a block and are one edit apart; each pair in one of its blocks only."""
    far = x.square[:, None] + y.square[None, :] - 2 * (x.counts @ y.counts.T)
    close = (far <= 2) & (bx[:, None] == by[None, :])
    i, j = np.nonzero(np.triu(close, 1) if same else close)
    least = np.minimum(x.length[i], y.length[j])
    ours = least == shorter[i]  # two longer words meet in a block of their own length
    i, j, least = i[ours], j[ours], least[ours]
    front, back = _common(x.front[i], y.front[j]), _common(x.back[i], y.back[j])
    replaced = x.length[i] == y.length[j]
    near = np.where(replaced, front + back == least - 1, front + back >= least)
    place = np.where(replaced, front, np.minimum(least - back, least - 1))
    piece = (place >= least // 3).astype(int) + (place >= least * 2 // 3)
    near &= piece == edited[i]
    return i[near], j[near]


def _best(word: np.ndarray, near: np.ndarray, n: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each word its most frequent near word (ties: the first in order) and how many it has."""
    by = np.lexsort((order[near], -n[near], word))
    word, near = word[by], near[by]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else np.zeros(0, int)
    return word[first], near[first], np.diff(np.append(first, len(word)))


def _compare(table: pa.Table) -> pa.RecordBatch:
    """Near words within each block of a table whose blocks are complete."""
    words = table["word"].combine_chunks()
    n, block, shorter, edited = (table[c].to_numpy() for c in ("n", "block", "shorter", "edited"))
    found_a, found_b, known = [], [], {}
    width = int(shorter.max(initial=0)) + 1
    for a, a_to, b, b_to in _cuts(block, width):
        if a_to - a < 2 and a == b:
            continue
        x = known.get(a) or _Letters(words[a:a_to], width)
        y = x if a == b else _Letters(words[b:b_to], width)
        known = {a: x}
        i, j = _near(x, y, a == b, block[a:a_to], block[b:b_to], shorter[a:a_to], edited[a:a_to])
        found_a.append(i + a)
        found_b.append(j + b)
    one, other = (np.concatenate(x) if x else np.zeros(0, int) for x in (found_a, found_b))
    order = np.zeros(len(words), np.int64)
    order[pc.array_sort_indices(words).to_numpy()] = np.arange(len(words))
    word, near, many = _best(np.append(one, other), np.append(other, one), n, order)
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(word)), pa.array(many, pa.int64()), pa.array(n[near], pa.int64()),
         words.take(pa.array(near))], ["word", "n_near", "form_n", "form"])


def _compare_blocks(batches):
    """Compare the words of each block; rows arrive in order of their blocks."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        rows += len(batch)
        if rows < 1 << 16:
            continue
        table = pa.Table.from_batches(held)
        block = table["block"].to_numpy()
        whole = int(np.flatnonzero(np.append(True, block[1:] != block[:-1]))[-1])
        if whole:
            yield _compare(table[:whole])
            held = table[whole:].combine_chunks().to_batches()
            rows = len(table) - whole
    if held:
        yield _compare(pa.Table.from_batches(held))


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      times: int = TIMES) -> DataFrame:
    """One row for each distinct ``word`` with its more usual spelling.

    ``words`` has one row for each occurrence; repeated rows each count, and
    null words and words shorter than ``least_length`` (at least 3) or rarer than
    ``least_count`` are left out.  An empty table gives no rows.

    Returns ``word``, ``n`` (occurrences), ``n_near`` (words one edit away),
    ``form`` and ``form_n`` (the most frequent of these and its count, where it is
    at least ``times`` as frequent as the word; ties go to the first in
    code-point order) and ``root`` (the last word that is reached by following forms).
    Letters must be below U+0100.
    """
    counted = stored(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                     .where(F.col("n") >= least_count), "spelling-words")
    blocks = _blocks(counted).repartition("block").sortWithinPartitions("shorter", "block")
    near = blocks.mapInArrow(_compare_blocks, "word string, n_near long, form_n long, form string")
    best = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
    usual = F.col("best.n") <= -times * F.col("n")
    forms = stored(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")),
        "spelling-forms")
    return forms.join(_roots(forms, times), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame, times: int) -> DataFrame:
    """The last form of each word that has one.

    Each step multiplies the count by ``times``, so counts (below 2^63) bound
    the number of steps, and every join doubles the steps taken.
    """
    ahead = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps = 1
    while times ** steps < 1 << 63:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        steps *= 2
    return ahead
