"""Benchmark decontamination: find short test items inside long documents.

An item is found in a document when at least 75 % of the item's five-word
shingles occur in it.  The search is a MinHash containment search:

* Items are partitioned by size.  For items of up to ``w`` shingles, a
  document is read in stretches of ``w`` shingles, so the sets compared are of
  like size however long the document is, and an item's text stands out.
* Item and document are candidates when one of 48 MinHash coordinates of the
  item equals that of a stretch.  Each coordinate agrees with a chance of at
  least a quarter for an item at the threshold, wherever its shingles stand,
  so that about one such item in a million is missed.
* Items of up to eight shingles are compared with single shingles.  A coordinate
  then agrees with a chance of at least three quarters, and ten miss as few; an
  item of one shingle is always found.
* Candidates are verified on the full shingle sets.

Items are held by every task, in parts of limited size; documents are not
shuffled at all.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics.llm.words import distinct_per_text, mix, shingles, slices, split_words

SHINGLE_WORDS = 5
COORDINATES = 48
SHORT_SHINGLES, SHORT_COORDINATES = 8, 10
PART_CHARS = 16_000_000  # of item text that a task holds at once
_FILTER_BITS = 20


def _shifted(scattered: np.ndarray, k: int) -> np.ndarray:
    out = scattered * np.uint32(2 * k + 0x9E3779B1)
    out ^= out >> np.uint32(15)
    out *= np.uint32(0x85EBCA6B)
    out ^= out >> np.uint32(13)
    return out


def _scatter(values: np.ndarray) -> np.ndarray:
    return (mix(values ^ np.uint64(0x2545F4914F6CDD1D)) >> np.uint64(32)).astype(np.uint32)


def _width(sizes: np.ndarray) -> np.ndarray:
    """Shingles in the stretches that items of these sizes are compared with."""
    return np.where(sizes > SHORT_SHINGLES, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64), 1)


def _coordinates(width: int) -> int:
    return COORDINATES if width > 1 else SHORT_COORDINATES


def _index(texts: pa.Array):
    """For each item size: sorted (coordinate, minimum) keys, their items and a filter of their low bits."""
    values, begin = distinct_per_text(*shingles(split_words(texts), SHINGLE_WORDS))
    sizes = np.diff(begin)
    widths, tables = np.where(sizes > 0, _width(sizes), 0), {}
    scattered = _scatter(values)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        keys = np.array([[k << 32 | int(_shifted(scattered[begin[i]:begin[i + 1]], k).min())
                          for k in range(_coordinates(width))] for i in own.tolist()], np.int64)
        order = np.argsort(keys, axis=None, kind="stable")
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[keys.ravel() & ((1 << _FILTER_BITS) - 1)] = True
        tables[width] = keys.ravel()[order], np.repeat(own, _coordinates(width))[order], maybe
    return values, begin, tables


def _candidates(values: np.ndarray, begin: np.ndarray, tables: dict) -> np.ndarray:
    """Distinct (document, item) pairs that agree in a coordinate."""
    scattered, found = _scatter(values), [np.zeros((0, 2), np.int64)]
    stretches = {}
    for width in tables:
        pieces = -(-np.diff(begin) // width)
        owner = np.repeat(np.arange(len(pieces)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        stretches[width] = owner, begin[:-1][owner] + nth * width
    for k in range(COORDINATES):
        shifted = _shifted(scattered, k)
        for width, (keys, items, maybe) in tables.items():
            if k >= _coordinates(width):
                continue
            owner, starts = stretches[width]
            lowest = np.minimum.reduceat(shifted, starts) if width > 1 else shifted
            hits = np.flatnonzero(maybe[lowest & np.uint32((1 << _FILTER_BITS) - 1)])
            key = lowest[hits].astype(np.int64) | k << 32
            left, right = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
            n = right - left
            at = np.repeat(left - (np.cumsum(n) - n), n) + np.arange(n.sum())
            found.append(np.stack([np.repeat(owner[hits], n), items[at]], 1))
    return np.unique(np.concatenate(found), axis=0)


def _search(items: pa.Table, percent: int):
    item_ids = items.column("item_id")

    def search(batches):
        item_values, item_begin, tables = _index(items.column("text"))
        for batch in batches:
            for lo, hi in slices(batch.column("text")):
                values, begin = shingles(split_words(batch.column("text").slice(lo, hi - lo)), SHINGLE_WORDS)
                if not len(values):
                    continue
                docs, found, sizes, shared = [], [], [], []
                own, last = None, None
                for doc, item in _candidates(values, begin, tables).tolist():
                    if doc != last:
                        own, last = np.sort(values[begin[doc]:begin[doc + 1]]), doc
                    wanted = item_values[item_begin[item]:item_begin[item + 1]]
                    common = int((own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted).sum())
                    if 100 * common >= percent * len(wanted):
                        docs.append(lo + doc)
                        found.append(item)
                        sizes.append(len(wanted))
                        shared.append(common)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(docs, pa.int64())),
                     item_ids.take(pa.array(found, pa.int64())).combine_chunks(),
                     pa.array(sizes, pa.int64()), pa.array(shared, pa.int64())],
                    ["id", "item_id", "n_item_shingles", "n_shared"])
    return search


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75) -> DataFrame:
    """Test items whose shingles occur to ``percent`` or more in a document.

    ``items`` has ``item_id`` and ``text``.  Returns one row for each document
    and item found: the document's id, ``item_id``, ``n_item_shingles``,
    ``n_shared`` and ``containment``.  Clean documents have no row.

    Words are runs of anything but ASCII white space, with ``A-Z`` lower-cased.
    An item of one to four words is only found in a document that consists of
    the same words.  Null and blank texts contain nothing and are found
    nowhere.  Repeated rows on either side give repeated results, null ids stay
    null, and an empty table on either side gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_parts = int(chars // PART_CHARS) + 1
    schema = "id long, item_id long, n_item_shingles long, n_shared long"
    found = []
    for part in range(n_parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(n_parts)) == part) if n_parts > 1 else items
        found.append(texts.mapInArrow(_search(own.toArrow(), percent), schema))
    return reduce(DataFrame.union, found).select(
        F.col("id").alias(id_col), "item_id", "n_item_shingles", "n_shared",
        (F.col("n_shared") / F.col("n_item_shingles")).alias("containment"))
