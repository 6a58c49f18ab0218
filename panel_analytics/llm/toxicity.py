"""Toxicity: a linear-chain conditional random field that tags toxic words.

Labels exist for documents only.  The words to tag are learned from them: the
words and word beginnings that explain the most toxic documents and hardly
occur in clean ones.  The field is then trained on the tagged words of a
bounded sample, with word and word-beginning features, so it also knows forms
that it has not seen.  Forward-backward marginals give every word's chance of
being toxic; a document's score is that of its surest word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panel_analytics.llm.words import Words, mix, not_letter, slices, split_words

SAMPLE_DOCS = 1500       # of each label that training uses
SAMPLE_CHARS = 4_000_000   # and at most about so many characters of each label's texts
BEGINNINGS = (4, 5, 6)   # bytes
CHAIN = 128              # words; longer texts are several chains
_BITS = 18
_EPOCHS = 60


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers, and a check value for each, since features share numbers.

    One column is for the word and one for each of its beginnings.
    """
    length = words.end - words.start
    keys = [words.hash()] + [mix(words.eight_bytes(words.start, np.minimum(length, n)) + np.uint64(n << 56))
                             for n in BEGINNINGS]
    keys = np.stack(keys, 1)
    return (keys >> np.uint64(64 - _BITS)).astype(np.int32), keys.astype(np.uint16)


class _Chains:
    """Words arranged in chains, longest first, so that step ``t`` works on one row of numbers."""

    def __init__(self, counts: np.ndarray):
        chains = -(-counts // CHAIN)
        nth = np.arange(chains.sum()) - np.repeat(np.cumsum(chains) - chains, chains)
        length = np.minimum(np.repeat(counts, chains) - nth * CHAIN, CHAIN)
        begin = np.repeat(np.cumsum(counts) - counts, chains) + nth * CHAIN
        order = np.argsort(-length, kind="stable")
        self.begin, self.active = begin[order], [int((length > t).sum()) for t in range(length.max(initial=0))]

    def steps(self):
        return [self.begin[:n] + t for t, n in enumerate(self.active)]


def _marginals(odds: np.ndarray, chains: _Chains, switch: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
    """Chance that each word is toxic.  ``odds``: of the word alone; ``switch[a, b]``: weight of b after a.

    ``pairs`` gets the expected number of each pair of neighbouring tags.
    """
    steps, forward, out = chains.steps(), [], np.empty(len(odds), np.float32)
    for t, at in enumerate(steps):
        if t:
            p = forward[-1][:len(at)]
            clean, toxic = (1 - p) * switch[0, 0] + p * switch[1, 0], (1 - p) * switch[0, 1] + p * switch[1, 1]
        else:
            clean = toxic = np.ones(len(at), np.float32)
        toxic = toxic * odds[at]
        forward.append(toxic / (clean + toxic))
    after = np.zeros((2, 0), np.float32)  # weight of what follows, given a clean or a toxic word
    for t in range(len(steps) - 1, -1, -1):
        at, p = steps[t], forward[t]
        follows = np.ones((2, len(at)), np.float32)
        follows[:, :after.shape[1]] = after
        clean, toxic = (1 - p) * follows[0], p * follows[1]
        out[at] = toxic / (clean + toxic)
        if t:
            now = np.stack([follows[0], follows[1] * odds[at]])
            if pairs is not None:
                before = np.stack([1 - forward[t - 1][:len(at)], forward[t - 1][:len(at)]])
                joint = before[:, None] * switch[:, :, None] * now[None]
                pairs += (joint / joint.sum((0, 1))).sum(2)
            after = switch @ now
            after /= after.sum(0)
    return out


def _explaining(features: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The fewest features that explain the toxic documents and are rare in clean ones."""
    n_docs, size = len(toxic), 1 << _BITS
    chosen = np.zeros(size, bool)
    pairs = np.unique(np.concatenate([np.unique(doc * size + column) for column in features.T]))
    owner, feature = pairs // size, pairs % size
    clean = (np.bincount(feature[~toxic[owner]], minlength=size) + 0.2) / max(1, (~toxic).sum())
    share = 1 / max(1, toxic.sum())
    longest = np.zeros(size, np.int8)  # of equal features, the most specific one
    for rank, column in enumerate((1, 2, 3, 0)):
        longest[features[:, column]] = rank
    open_ = toxic.copy()
    for _ in range(200):
        live = open_[owner]
        explained = np.bincount(feature[live], minlength=size) * share
        gain = np.where(explained > 50 * clean, explained + longest * share / 100, 0)
        best = int(gain.argmax())
        if gain[best] < max(0.002, 3 * share):
            break
        chosen[best] = True
        open_[owner[live & (feature == best)]] = False
    return chosen


def fit_tagger(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature weights (the last one is the bias), tag transitions and the check value of each weight's feature."""
    words = split_words(texts, not_letter)
    (features, checks), doc = _features(words), words.text_of()
    seen = np.zeros(1 << _BITS, np.uint16)
    weights, links = np.zeros((1 << _BITS) + 1, np.float32), np.zeros((2, 2), np.float32)
    weights[-1] = -6
    if not len(features):
        return weights, links, seen
    tag = np.zeros(len(doc), bool)
    for number in np.flatnonzero(_explaining(features, doc, toxic)).tolist():
        at, column = np.nonzero(features == number)
        values, times = np.unique(checks[at, column], return_counts=True)
        tag[at[checks[at, column] == values[times.argmax()]]] = True
    tag &= toxic[doc]
    for own in (~tag, tag):  # toxic features keep the numbers that they share
        seen[features[own]] = checks[own]
    chains = _Chains(words.counts())
    want_links = np.zeros((2, 2))
    for at, before in zip(chains.steps()[1:], chains.steps()):
        np.add.at(want_links, (tag[before[:len(at)]].astype(int), tag[at].astype(int)), 1)
    speed, link_speed = np.zeros_like(weights), np.zeros((2, 2))
    for _ in range(_EPOCHS):
        score = np.clip(weights[features].sum(1) + weights[-1], -30, 30)
        pairs = np.zeros((2, 2))
        chance = _marginals(np.exp(score), chains, np.exp(links), pairs)
        error = tag - chance
        slope = np.append(sum(np.bincount(column, error, 1 << _BITS) for column in features.T), error.sum()).astype(np.float32)
        slope -= 0.01 * weights
        link_slope = want_links - pairs - 0.01 * links
        speed += slope ** 2
        link_speed += link_slope ** 2
        weights += 0.5 * slope / np.sqrt(speed + 1e-6)
        links += (0.1 * link_slope / np.sqrt(link_speed + 1e-6)).astype(np.float32)
    return weights, links, seen


def _tag(weights: np.ndarray, links: np.ndarray, seen: np.ndarray):
    def tag(batches):
        for batch in batches:
            for lo, hi in slices(batch.column("text")):
                words = split_words(batch.column("text").slice(lo, hi - lo), not_letter)
                features, checks = _features(words)
                score = np.where(seen[features] == checks, weights[features], 0).sum(1) + weights[-1]
                score = np.clip(score, -30, 30).astype(np.float32)
                chance = _marginals(np.exp(score), _Chains(words.counts()), np.exp(links))
                best, some = np.zeros(hi - lo), words.counts() > 0
                if some.any():
                    best[some] = np.maximum.reduceat(chance, words.first[:-1][some])
                spans = [[] for _ in range(hi - lo)]
                found = np.flatnonzero(chance >= 0.5)
                for i, word in zip((np.searchsorted(words.first, found, "right") - 1).tolist(), found.tolist()):
                    head = words.data[words.bounds[i]:words.start[word]]
                    at = int((head & 0xC0 != 0x80).sum())
                    own = words.data[words.start[word]:words.end[word]]
                    spans[i].append({"start": at, "end": at + int((own & 0xC0 != 0x80).sum())})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, hi - lo), pa.array(np.clip(best, 0, 1), pa.float64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    ["id", "score", "spans"])
    return tag


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Score every document of ``docs`` with a tagger trained on ``labels``.

    ``labels`` has the same id and ``toxic`` (0 or 1); only texts with a label
    are learned from, at most ``sample_docs`` of each label, chosen by a hash of
    the id.  Their texts are used whole, wherever the toxic words stand, until
    ``SAMPLE_CHARS`` characters are reached, so very long texts make a sample of
    fewer documents (of a single text beyond that size, a passage counts).  Returns the id, ``score`` (0 to 1) and ``spans``, the character
    offsets of words that are more likely toxic than not.

    Null, blank and letterless texts score 0.  A null id is kept and never
    learned from.  Repeated rows are scored alike.  Without labels of both
    kinds all scores are near 0.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col("toxic").cast("int").alias("toxic")).where(
        "id is not null and toxic in (0, 1)")
    chosen = known.where("toxic = 0").orderBy(F.xxhash64("id"), "id").limit(sample_docs).union(
        known.where("toxic = 1").orderBy(F.xxhash64("id"), "id").limit(sample_docs))
    earlier = Window.partitionBy("toxic").orderBy(F.xxhash64("id"), "id").rowsBetween(Window.unboundedPreceding, -1)
    room = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    sample = (texts.join(F.broadcast(chosen), "id").where(F.length("text") > 0)
              .withColumn("before", F.coalesce(F.sum(F.length("text")).over(earlier), F.lit(0)))
              .where(F.col("before") < SAMPLE_CHARS)
              .select("id", F.substring("text", F.pmod(F.xxhash64("id"), room).cast("int") + 1, F.lit(SAMPLE_CHARS)).alias("text"),
                      "toxic").toArrow())
    sample = sample.sort_by([("id", "ascending")])
    model = fit_tagger(sample.column("text"), sample.column("toxic").to_numpy() == 1)
    found = texts.mapInArrow(_tag(*model), "id long, score double, spans array<struct<start:long,end:long>>")
    return found.withColumnRenamed("id", id_col)
