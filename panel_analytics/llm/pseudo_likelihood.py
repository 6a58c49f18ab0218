"""Language-model scores: masked pseudo-likelihood of a small window network.

The network hides one word at a time and predicts it from the two words on
either side.  The sum of the log-probabilities of all words of a document,
each given its neighbours, is the document's pseudo-log-likelihood.

1. Words are counted over the whole corpus.  The most frequent ones get a
   token of their own, the others share tokens by their endings.  The counts
   of all words stay in a table, so the vocabulary grows with the corpus.
2. Every partition trains a copy of the network on all its texts, and the
   copies are averaged, weighted by their words.  Sums are formed in a few
   tasks, so the driver gets a fixed amount however large the corpus is.
3. The averaged network scores every document.  A word that shares its token
   adds the probability of this word among all with that token, which a join
   with the table of counts gives.

A token is predicted in two steps, its group of 32 and its place in the group,
so that a prediction costs 64 outputs and not one for each token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics.llm.stored import stored
from panel_analytics.llm.words import Words, mix, slices, split_words

GROUP = 32
N_WORDS, N_ENDINGS = 768, 255  # and one token for what lies beyond a text's ends
N_TOKENS = N_WORDS + N_ENDINGS + 1
HIDDEN = 24
WINDOW = (-2, -1, 1, 2)
BATCH = 8192
RATE = 0.15  # of learning
SUMS = 8  # tasks that add up trained copies
_OUTSIDE = N_TOKENS - 1


@dataclass
class Network:
    """``context[k]`` embeds the token at ``WINDOW[k]``; the others predict groups and places."""

    context: np.ndarray = None
    groups: np.ndarray = None
    places: np.ndarray = None

    SHAPES = ((len(WINDOW), N_TOKENS, HIDDEN), (N_TOKENS // GROUP, HIDDEN + 1), (N_TOKENS // GROUP, GROUP, HIDDEN + 1))

    @classmethod
    def start(cls, counts: np.ndarray) -> Network:
        """Small random embeddings, and outputs that give the tokens' plain frequencies."""
        random = np.random.default_rng(7)
        context, groups, places = (random.normal(0, 0.1, shape).astype(np.float32) for shape in cls.SHAPES)
        groups[:, -1] = np.log(counts.reshape(-1, GROUP).sum(1) + 1)
        places[:, :, -1] = np.log(counts.reshape(-1, GROUP) + 1)
        return cls(context, groups, places)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.context.ravel(), self.groups.ravel(), self.places.ravel()])

    @classmethod
    def from_flat(cls, flat: np.ndarray) -> Network:
        sizes = np.cumsum([int(np.prod(shape)) for shape in cls.SHAPES])
        return cls(*(part.reshape(shape).copy() for part, shape in zip(np.split(flat, sizes[:-1]), cls.SHAPES)))

    def pass_(self, tokens: np.ndarray, around: np.ndarray, speeds: Network | None = None) -> np.ndarray:
        """Log-probability of each token given those around it; with ``speeds``, also learn from them."""
        order = np.argsort(tokens // GROUP, kind="stable")
        tokens, around = tokens[order], around[:, order]
        hidden = np.ones((len(tokens), HIDDEN + 1), np.float32)
        hidden[:, :-1] = np.tanh(sum(table.take(at, 0) for table, at in zip(self.context, around)))
        group, place, row = tokens // GROUP, tokens % GROUP, np.arange(len(tokens))
        by_group = _log_softmax(hidden @ self.groups.T)
        out = by_group[row, group]
        if speeds:
            error = -np.exp(by_group)
            error[row, group] += 1
            back = error @ self.groups
            _climb(self.groups, speeds.groups, error.T @ hidden)
        cuts = np.searchsorted(group, np.arange(N_TOKENS // GROUP + 1))
        for g, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            if a == b:
                continue
            by_place = _log_softmax(hidden[a:b] @ self.places[g].T)
            out[a:b] += by_place[row[:b - a], place[a:b]]
            if speeds:
                error = -np.exp(by_place)
                error[row[:b - a], place[a:b]] += 1
                back[a:b] += error @ self.places[g]
                _climb(self.places[g], speeds.places[g], error.T @ hidden[a:b])
        if speeds:
            back = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
            for table, speed, at in zip(self.context, speeds.context, around):
                by_token = np.argsort(at, kind="stable")
                which, first = np.unique(at[by_token], return_index=True)
                slope, own = np.add.reduceat(back[by_token], first), speed[which]
                own += slope ** 2
                speed[which] = own
                table[which] += RATE * slope / np.sqrt(own + 1e-6)
        result = np.empty(len(out))
        result[order] = out
        return result


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def _climb(weights: np.ndarray, speed: np.ndarray, slope: np.ndarray) -> None:
    speed += slope ** 2
    weights += RATE * slope / np.sqrt(speed + 1e-6)


def _shared_tokens(words: Words) -> np.ndarray:
    """The token that each word shares with others of its ending."""
    ending = np.maximum(words.end - 3, words.start)
    return (N_WORDS + mix(words.eight_bytes(ending, words.end - ending)) % np.uint64(N_ENDINGS)).astype(np.int32)


def _tokens(words: Words, hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """``frequent``: sorted hashes of the words that have a token of their own."""
    out = _shared_tokens(words)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        own = frequent[at] == hashes
        out[own] = at[own]
    return out


def _around(tokens: np.ndarray, words: Words) -> np.ndarray:
    """The tokens at each place of the window, and a mark of its own beyond a text's ends."""
    text, place = words.text_of(), np.arange(len(tokens))
    begin, end = words.first[text], words.first[text + 1]
    out = np.empty((len(WINDOW), len(tokens)), np.int32)
    for k, shift in enumerate(WINDOW):
        at = place + shift
        out[k] = np.where((at >= begin) & (at < end), tokens[np.clip(at, 0, len(tokens) - 1)], _OUTSIDE)
    return out


def _count(batches):
    for batch in batches:
        for lo, hi in slices(batch.column("text")):
            words = split_words(batch.column("text").slice(lo, hi - lo))
            hashes, at, times = np.unique(words.hash(), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(_shared_tokens(words)[at]), pa.array(times)],
                                             ["word", "token", "n"])


def _train(frequent: np.ndarray, start: np.ndarray):
    def train(batches):
        network, speeds, n = Network.from_flat(start), Network.from_flat(np.zeros_like(start)), 0
        for batch in batches:
            for lo, hi in slices(batch.column("text")):
                words = split_words(batch.column("text").slice(lo, hi - lo))
                tokens = _tokens(words, words.hash(), frequent)
                around, mixed = _around(tokens, words), np.random.default_rng(n).permutation(len(tokens))
                for at in range(0, len(mixed), BATCH):
                    own = mixed[at:at + BATCH]
                    network.pass_(tokens[own], around[:, own], speeds)
                n += len(tokens)
        yield _weighted(network.flat().astype(np.float64) * n, n)
    return train


def _add(batches):
    total, n = 0.0, 0
    for batch in batches:
        for row in range(len(batch)):
            total = total + np.frombuffer(batch.column("weights")[row].as_py())
            n += batch.column("n")[row].as_py()
    if n:
        yield _weighted(total, n)


def _weighted(weights: np.ndarray, n: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([n], pa.int64())], ["weights", "n"])


def _score(frequent: np.ndarray, weights: np.ndarray):
    def score(batches):
        network = Network.from_flat(weights)
        for batch in batches:
            for lo, hi in slices(batch.column("text")):
                words = split_words(batch.column("text").slice(lo, hi - lo))
                hashes, text = words.hash(), words.text_of()
                tokens = _tokens(words, hashes, frequent)
                around, each = _around(tokens, words), np.empty(len(tokens))
                for at in range(0, len(tokens), 4 * BATCH):
                    own = slice(at, at + 4 * BATCH)
                    each[own] = network.pass_(tokens[own], around[:, own])
                sums = np.bincount(text, each, hi - lo)
                sharing = tokens >= N_WORDS
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, hi - lo), pa.array(words.counts()), pa.array(sums, pa.float64()),
                     _word_lists(text[sharing], hashes[sharing], hi - lo)], ["id", "n_words", "log_likelihood", "sharing"])
    return score


def _word_lists(text: np.ndarray, hashes: np.ndarray, n_texts: int) -> pa.Array:
    """For each text its different words and how often each occurs."""
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    words = pa.StructArray.from_arrays([pa.array(hashes[at].view(np.int64)), pa.array(np.diff(at, append=len(text)))], ["word", "times"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[at], np.arange(n_texts + 1)), pa.int32()), words)


def _shares(counts: DataFrame, frequent: DataFrame) -> DataFrame:
    """``(word, share)``: the log-probability of each word among all that share its token.

    As many occurrences as a token has different words are set aside for words
    that the corpus lacks.
    """
    sharing = counts.join(F.broadcast(frequent), "word", "left_anti")
    totals = sharing.groupBy("token").agg((F.sum("n") + F.count("*")).alias("total"))
    return sharing.join(F.broadcast(totals), "token").select("word", F.log(F.col("n") / F.col("total")).alias("share"))


def score_likelihood(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train the window network on all texts of ``docs`` and score each of them.

    Returns the id, ``n_words``, ``log_likelihood`` (the sum over all words, at
    most 0) and ``per_word``, its mean; higher means more like the corpus.

    Words are runs of anything but ASCII white space, with ``A-Z`` lower-cased.
    Null and blank texts have no words, a sum of 0 and a null mean.  Repeated
    rows are scored alike, null ids stay null, and an empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = stored(texts.select("text").mapInArrow(_count, "word long, token int, n long").groupBy("word").agg(
        F.min("token").alias("token"), F.sum("n").alias("n")), "words")
    most = counts.orderBy(F.desc("n"), "word").limit(N_WORDS).select("word", "n")
    top = most.toArrow()
    hashes = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    frequent, frequency = hashes[order], np.zeros(N_TOKENS)
    frequency[:len(order)] = top.column("n").to_numpy()[order]
    start = Network.start(frequency).flat()

    copies = stored(texts.select("text").mapInArrow(_train(frequent, start), "weights binary, n long").where("n > 0"), "networks")
    sums = copies.repartition(SUMS).mapInArrow(_add, "weights binary, n long").collect()
    n = sum(row["n"] for row in sums)
    weights = (sum(np.frombuffer(row["weights"]) for row in sums) / n).astype(np.float32) if n else start
    found = stored(texts.mapInArrow(
        _score(frequent, weights), "id long, n_words long, log_likelihood double, sharing array<struct<word:long,times:long>>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    within = (found.select("row", F.inline("sharing")).join(_shares(counts, most.select("word")), "word")
              .groupBy("row").agg(F.sum(F.col("times") * F.col("share")).alias("within")))
    found = found.drop("sharing").join(within, "row", "left").withColumn(
        "log_likelihood", F.col("log_likelihood") + F.coalesce("within", F.lit(0.0)))
    return found.select(F.col("id").alias(id_col), "n_words", "log_likelihood",
                        F.try_divide("log_likelihood", "n_words").alias("per_word"))
