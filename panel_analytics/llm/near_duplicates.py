"""Near-duplicate documents by circulant MinHash.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75, and linked documents form groups.

1. Signatures: one permutation scatters a document's shingles, a second one,
   shifted by one place for each coordinate, gives all coordinates.  Five
   coordinates form a band, and 45 bands find a pair at the threshold with
   a chance of all but 5 in a million (more similar pairs with a greater one).
2. Documents with equal sets become one class, so that any number of copies
   costs one row afterwards.
3. Documents that share a band are compared on their signatures, whose equal
   coordinates estimate the similarity.  Only likely links form candidate
   clusters, so that texts with some boilerplate in common stay apart.
4. Inside each cluster every pair is compared on the full sets.

Large bands and clusters are cut into blocks of about ``BLOCK`` documents, one
task for each pair of blocks, so that no task holds more than two blocks.  A
task returns one link for each document at most, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics.llm.components import components
from panel_analytics.llm.stored import stored
from panel_analytics.llm.words import distinct_per_text, mix, shingles, slices, split_words

SHINGLE_WORDS = 5
BANDS, ROWS = 45, 5
BLOCK = 1024
SIGNED = "id long, n_shingles long, print long, bands array<long>, sketch binary"


def minhash(values: np.ndarray, begin: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash signatures, one column for each (non-empty) set.

    ``values[begin[i]:begin[i + 1]]`` are the members of set ``i``.  The first
    permutation scatters the members over the 32-bit numbers.  The second is a
    bijection of those numbers; coordinate ``k`` applies it ``k`` places further.
    """
    step = 0x85EBCA6B
    scattered = (mix(values ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32) * np.uint32(step)
    out = np.empty((coordinates, len(begin) - 1), np.uint32)
    for k in range(coordinates):
        shifted = scattered + np.uint32(k * step & 0xFFFFFFFF)
        shifted ^= shifted >> np.uint32(15)
        shifted *= np.uint32(0xC2B2AE35)
        shifted ^= shifted >> np.uint32(16)
        out[k] = np.minimum.reduceat(shifted, begin[:-1])
    return out


def _band_keys(signature: np.ndarray) -> np.ndarray:
    bands = signature.reshape(BANDS, ROWS, -1).astype(np.uint64)
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], signature.shape[1], 1)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, row])
    return keys.T


def sign(batches):
    """For each row of ``(id, text)`` the columns of ``SIGNED``.

    ``print`` is equal for equal sets, ``sketch`` holds the lowest byte of each coordinate.
    """
    for batch in batches:
        for lo, hi in slices(batch.column("text")):
            values, begin = distinct_per_text(
                *shingles(split_words(batch.column("text").slice(lo, hi - lo)), SHINGLE_WORDS))
            size = np.diff(begin)
            full = np.flatnonzero(size)
            print_, keys = np.zeros(hi - lo, np.uint64), np.zeros((0, BANDS), np.uint64)
            sketch = np.zeros(0, np.uint8)
            if len(full):
                starts = np.append(begin[:-1][full], begin[-1])
                print_[full] = np.add.reduceat(mix(values + np.uint64(77)), starts[:-1])
                signature = minhash(values, starts, BANDS * ROWS)
                keys, sketch = _band_keys(signature), signature.T.astype(np.uint8)
            offsets = np.concatenate(([0], np.cumsum((size > 0) * BANDS))).astype(np.int32)
            sketches = pa.Array.from_buffers(pa.binary(), hi - lo, [
                None, pa.py_buffer(offsets * np.int32(ROWS)), pa.py_buffer(sketch.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(lo, hi - lo), pa.array(size, pa.int64()), pa.array(print_.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64))),
                 sketches],
                ["id", "n_shingles", "print", "bands", "sketch"])


def similar(values: np.ndarray, begin: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets reach the similarity, as a matrix.  ``other`` marks the sets of the second block.

    Pairs within one block are compared if there is only one, else those across.
    """
    size, n = np.diff(begin), len(begin) - 1
    owner = np.repeat(np.arange(n), size)
    order = np.argsort(values, kind="stable")
    new = np.concatenate(([True], values[order][1:] != values[order][:-1]))
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1  # a shingle of one set only is in no intersection
    row, column = owner[order][shared], np.cumsum(new[shared]) - 1
    left, right = (np.flatnonzero(~other), np.flatnonzero(other)) if other.any() else (np.arange(n),) * 2
    common = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    cuts = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + width, width))
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        has = np.zeros((n, width), np.float32)
        has[row[a:b], column[a:b] - k * width] = 1
        common += has[left] @ has[right].T
    union = size[left][:, None] + size[right][None] - common
    return_ = np.zeros((n, n), bool)
    return_[np.ix_(left, right)] = 100 * common >= percent * union
    return return_ | return_.T


def _to_lowest(ids: np.ndarray, linked: np.ndarray) -> pa.Table:
    """One link for each document that links join to a smaller id: to the smallest of these."""
    lowest, before = ids, None
    while before is None or (lowest != before).any():
        before = lowest
        lowest = np.minimum(before, np.where(linked, before, np.iinfo(np.int64).max).min(1))
    moved = lowest != ids
    return pa.table({"a": ids[moved], "b": lowest[moved]})


def _link_texts(percent: int):
    def link(table: pa.Table) -> pa.Table:
        values, begin = distinct_per_text(*shingles(split_words(table.column("text")), SHINGLE_WORDS))
        linked = similar(values, begin, table.column("second").to_numpy(), percent)
        return _to_lowest(table.column("id").to_numpy(), linked)
    return link


def _coordinates(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)


def least_equal(percent: int) -> int:
    """Equal coordinates that a pair of this similarity has but for one in three million (five deviations)."""
    share, n = percent / 100, BANDS * ROWS
    return max(0, int(n * share - 5 * (n * share * (1 - share)) ** 0.5))


def _likely(least: int):
    def judge(batches):
        for batch in batches:
            equal = (_coordinates(batch.column("one")) == _coordinates(batch.column("other"))).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("low"), pa.array(equal >= least)], ["id", "low", "likely"])
    return judge


def _link_sketches(least: int):
    def link(table: pa.Table) -> pa.Table:
        sketch = _coordinates(table.column("sketch")).T.copy()
        equal = np.zeros((table.num_rows,) * 2, np.uint8)  # there are fewer than 256 coordinates
        for row in sketch:
            equal += row[:, None] == row
        return _to_lowest(table.column("id").to_numpy(), equal >= least)
    return link


def _block_pairs(members: DataFrame) -> DataFrame:
    """Cut every ``team`` of ``members(team, id)`` into blocks and list the pairs ``i, j`` of blocks an id is in."""
    sizes = members.groupBy("team").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    blocks = (sizes.join(members, "team")
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int"))
              .withColumn("partner", F.explode(F.expr("sequence(0, n_blocks - 1)"))))
    return blocks.select("id", "team", F.least("block", "partner").alias("i"),
                         F.greatest("block", "partner").alias("j"), (F.col("block") > F.col("partner")).alias("second"))


def likely_links(signed: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join all documents of ``signed`` which share a band and are similar by their signatures.

    Each member of a band is compared with the band's smallest id.  If all are
    likely links, they join the whole band.  Else all its members are compared.
    """
    banded = signed.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    matches = stored(banded.join(shared.select("band", "low"), "band").where("id <> low"), "band-matches")

    # Sketches of all documents grow with the corpus, so they are never broadcast.
    one = signed.select("id", F.col("sketch").alias("one")).hint("merge")
    other = signed.select(F.col("id").alias("low"), F.col("sketch").alias("other")).hint("merge")
    judged = stored(matches.select("id", "low").distinct().join(one, "id").join(other, "low")
                    .select("id", "low", "one", "other")
                    .mapInArrow(_likely(least_equal(percent)), "id long, low long, likely boolean"), "judged-matches")

    mixed = (matches.join(judged, ["id", "low"]).groupBy("band", "low")
             .agg(F.count("*").alias("others"), F.min("likely").alias("all_likely"))
             .where("others > 1 and not all_likely"))
    members = stored(matches.join(mixed.select("band"), "band").select(F.col("band").alias("team"), "id")
                     .union(mixed.select("band", "low")), "mixed-bands")
    within = (_block_pairs(members).join(signed.select("id", "sketch").hint("merge"), "id").groupBy("team", "i", "j")
              .applyInArrow(_link_sketches(least_equal(percent)), "a long, b long"))
    return judged.where("likely").select(F.col("id").alias("a"), F.col("low").alias("b")).union(within)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row for each row of ``docs``: the id, ``n_shingles`` (set
    size), ``component_id`` (the smallest id that links reach, itself
    included) and ``kept`` (whether the row has that id).

    Words are runs of anything but ASCII white space, with ``A-Z`` lower-cased.
    A text of one to four words has one shingle, its whole sequence.  A null
    or blank text has none and is linked with nothing.  Rows that repeat an id
    count as one document with links of all its texts.  A row with a null id
    takes part in no group: its ``component_id`` is null and ``kept`` is true.
    An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(sign, SIGNED), "signatures")
    usable = signed.where("id is not null and n_shingles > 0")
    classes = stored(usable.groupBy("print", "n_shingles").agg(F.min("id").alias("class_id")), "classes")

    firsts = usable.join(classes.select(F.col("class_id").alias("id"), "print", "n_shingles"),
                         ["id", "print", "n_shingles"], "left_semi")
    clusters = stored(components(likely_links(firsts, percent)), "clusters")

    # The table of pairs grows with the corpus, so it is never broadcast.
    pairs = _block_pairs(clusters.select(F.col("component").alias("team"), F.col("node").alias("id")))
    links = (texts.join(pairs.hint("merge"), "id").groupBy("team", "i", "j")
             .applyInArrow(_link_texts(percent), "a long, b long"))
    repeated = usable.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    same_id = usable.join(repeated, "id").join(classes, ["print", "n_shingles"]).select("class_id", "id")
    groups = components(links.union(same_id)).withColumnRenamed("node", "class_id")

    found = classes.join(groups, "class_id", "left").select(
        "print", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
    return (signed.drop("bands", "sketch").join(found, ["print", "n_shingles"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
