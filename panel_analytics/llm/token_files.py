"""Token-id files: whole texts tokenised in order and stored as coded blocks.

A token file set is a Parquet folder with one row for each block: the part and
number of the block, the documents in it with their number of ids, and the ids
themselves, coded by ``range_coder``.  Blocks hold whole documents and decode on
their own, so readers split the work by block and a damaged block spoils no
other.  Parts and blocks follow the order that was asked for.
"""

from __future__ import annotations

import os
import sys
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from panel_analytics.llm import range_coder
from panel_analytics.llm.words import Words, is_space, slices, split_words

BLOCK_IDS = 2_000_000  # a block is closed at this size; only a longer document exceeds it
KNOWN_WORDS = 400_000  # that a Python worker keeps with their ids, and as many that it met of late
SLICE_BYTES = 8 << 20  # of text tokenised at once: more share a look at each distinct word

_BLOCKS = "part int, block long, doc_ids array<long>, lengths array<long>, ids binary"


def _worker_cache(name: str) -> dict:
    """A dictionary that outlives the task in a reused Python worker."""
    return sys.modules.setdefault(f"_kept_{name}", {})


class _WordTokenizer:
    """Tokenises texts piece by piece, each distinct piece once.

    A piece ends at white space and where another sign follows an ASCII letter.
    Valid for tokenizers that drop ASCII white space and join nothing across
    these ends, which ``splits_pieces`` tests; others get whole texts.  If the case
    of ASCII letters makes no difference either, pieces that differ in it only
    are tokenised once.
    """

    def __init__(self, definition: str):
        kept = _worker_cache("tokenizer")
        key = zlib.crc32(definition.encode())
        if kept.get("key") != key:
            kept.clear()
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
            tokenizer = Tokenizer.from_str(definition)
            tokenizer.no_padding()
            tokenizer.no_truncation()
            kept.update(key=key, tokenizer=tokenizer, words={}, older={}, by_piece=splits_pieces(tokenizer),
                        any_case=ignores_case(tokenizer))
        self.kept, self.tokenizer = kept, kept["tokenizer"]
        self.by_piece, self.any_case = kept["by_piece"], kept["any_case"]
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.cuts_before = np.array([i < 128 and not chr(i).isalpha() and chr(i) not in special for i in range(256)])

    def _pieces(self, texts: pa.Array) -> Words:
        words = split_words(texts, lower=False)
        data = words.data[:-8]
        letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
        cuts = letter[:-1] & self.cuts_before[data[1:]] & ~is_space(data[1:])
        cuts[words.bounds[(words.bounds > 0) & (words.bounds < len(data))] - 1] = False  # texts end here anyway
        cuts = np.flatnonzero(cuts) + 1
        start, end = (np.sort(np.concatenate((at, cuts)), kind="stable") for at in (words.start, words.end))
        return Words(words.data, words.bounds, start, end, np.searchsorted(start, words.bounds))

    def _keys(self, words: Words) -> np.ndarray:
        """A hash of each piece, the same for pieces with the same ids wherever that is certain."""
        if not self.any_case:
            return words.hash()
        data = words.data
        upper = (data - np.uint8(ord("A")) < 26).astype(np.uint8)
        keys = Words(data + (upper << np.uint8(5)), words.bounds, words.start, words.end, words.first).hash()
        special = np.flatnonzero(data == ord("<"))  # special tokens are told by their exact text
        if len(special):
            own = np.unique(np.searchsorted(words.start, special, "right") - 1)
            keys[own] = Words(data, words.bounds, words.start[own], words.end[own], words.first).hash() ^ np.uint64(1)
        return keys

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("i", one.ids).tobytes() for one in found]

    def _ids_of(self, keys: list[int], text_of) -> list[bytes]:
        """The ids of distinct pieces.  Of the pieces met before, those that went unused longest are forgotten."""
        kept = self.kept
        if len(kept["words"]) > KNOWN_WORDS:
            kept["older"], kept["words"] = kept["words"], {}
        known, older = kept["words"], kept["older"]
        found = list(map(known.get, keys))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = []
        for i in missing:
            ids = found[i] = older.get(keys[i])
            if ids is None:
                new.append(i)
        for i, ids in zip(new, self._encode(text_of(new))):
            found[i] = ids
        known.update((keys[i], found[i]) for i in missing)
        return found

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the number of ids of each."""
        if not self.by_piece:
            coded = self._encode(texts.fill_null("").to_pylist())
            return np.frombuffer(b"".join(coded), np.int32), np.array([len(x) // 4 for x in coded], np.int64)
        words = self._pieces(texts)
        keys, first, which = np.unique(self._keys(words), return_index=True, return_inverse=True)
        raw = words.data.tobytes()

        def text_of(pieces):
            own = first[pieces]
            return [raw[a:b].decode("utf-8", "replace") for a, b in zip(words.start[own].tolist(), words.end[own].tolist())]

        coded = self._ids_of(keys.tolist(), text_of)
        size = np.array([len(x) // 4 for x in coded], np.int64)
        flat, begin = np.frombuffer(b"".join(coded), np.int32), np.cumsum(size) - size
        many = size[which]
        ends = np.concatenate(([0], np.cumsum(many)))
        at = np.arange(ends[-1]) + np.repeat(begin[which] - ends[:-1], many)
        return flat[at], np.diff(ends[words.first])


def ignores_case(tokenizer: Tokenizer) -> bool:
    """Whether the case of ASCII letters makes no difference, and special tokens all hold a ``<``."""
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [*letters, letters, "it's don't we'll", "the Éa"]
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return all("<" in one for one in special) and all(ids(x) == ids(x.translate(str.maketrans(letters, letters.upper()))) for x in texts)


def splits_pieces(tokenizer: Tokenizer) -> bool:
    """Whether pieces can be tokenised on their own, tried on a text with all kinds of white space and signs."""
    words = [["It", "'s"], ["A"], ["(test", "),"], ["don", "'t"], ["3.5"], ["éa", "..."], ["ß"], ["x", "_1y", "-z", "!'s"], ["the"], ["12th"]]
    whole = ["".join(word) for word in words]
    together = tokenizer.encode(" \t".join(whole) + "\n\n" + "\r\n".join(whole) + "\x0b", add_special_tokens=False).ids
    apart = [i for word in words for piece in word for i in tokenizer.encode(piece, add_special_tokens=False).ids]
    return together == apart + apart


def _write(definition: str, end_id: int):
    def write(batches):
        tokenize, block = _WordTokenizer(definition), 0
        ids, docs, lengths, held, part = [], [], [], 0, 0

        def close():
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int64()),
                 pa.array([pa.concat_arrays(docs).to_pylist()], pa.list_(pa.int64())),
                 pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
                 pa.array([range_coder.encode(np.concatenate(ids))], pa.binary())],
                ["part", "block", "doc_ids", "lengths", "ids"])

        for batch in batches:
            for lo, hi in slices(batch.column("text"), SLICE_BYTES):
                part = batch.column("part")[lo].as_py()
                found, size = tokenize(batch.column("text").slice(lo, hi - lo))
                ids.append(np.insert(found, np.cumsum(size), end_id))
                lengths.append(size + 1)
                docs.append(batch.column("id").slice(lo, hi - lo))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield close()
                    ids, docs, lengths, held, block = [], [], [], 0, block + 1
        if docs:
            yield close()
    return write


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, order_by: list[str | Column] | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise every whole text and write a token file set to the new folder ``path``.

    ``tokenizer`` is the JSON definition of a tokenizer of the tokenizers
    library.  ``end_id`` follows each document.  Documents stand in ascending
    order of ``order_by`` (the id unless given); nulls come first and ties in
    any order.  A null text is an empty one.  Repeated rows are repeated
    documents, an empty table gives files without blocks, and other columns
    are ignored.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by or [id_col]]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                        F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)]).alias("key"))
    ordered = texts.repartitionByRange("key").sortWithinPartitions("key")
    (ordered.select("id", "text", F.spark_partition_id().alias("part"))
     .mapInArrow(_write(tokenizer, end_id), _BLOCKS).write.parquet(path))


def _read(with_ids: bool):
    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = range_coder.decode(row["ids"])
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                columns = {"doc_id": pa.array(row["doc_ids"], pa.int64()),
                           "start": pa.array(ends - lengths + row["before"]), "n_tokens": pa.array(lengths)}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(ids, pa.int32()))
                else:
                    raw = memoryview(ids.astype("<u4").tobytes())
                    columns["ids_crc32"] = pa.array(
                        [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())], pa.int64())
                yield pa.RecordBatch.from_pydict(columns)
    return read


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a token file set: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before.  With ``with_ids=False``
    their unsigned CRC-32 (``ids_crc32``, over little-endian 32-bit numbers)
    takes the place of the ids.  A damaged block raises an error.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    size = F.expr("aggregate(lengths, 0L, (a, b) -> a + b)")
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("parts_before"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum(size).over(within), F.lit(0)).alias("blocks_before")).join(
        parts, "part").select("part", "block", (F.col("parts_before") + F.col("blocks_before")).alias("before"))
    last = "ids array<int>" if with_ids else "ids_crc32 long"
    return blocks.join(starts, ["part", "block"]).select("doc_ids", "lengths", "ids", "before").mapInArrow(
        _read(with_ids), f"doc_id long, start long, n_tokens long, {last}")
