"""Adaptive context-mixing range coder for token ids.

Three predictions are made for every id: the id that last followed the two ids
before it (order 2), the one that last followed the id before it (order 1) and
the frequencies of all ids so far (order 0).  How much of the probability each
of them gets is learned for every combination of how well the order-2 and the
order-1 prediction have held so far, and the mixed probability drives a range
coder.  Nothing about the ids is known beforehand: a block's model starts
empty, so that blocks can be decoded on their own.

A block is coded in up to ``LANES`` stretches side by side.  They share one
model, which learns from all of them after every step, so that numpy handles a
step at once.  Layout of a block (little-endian)::

    magic "IDRC" | ids: u32 | largest id + 1: u32 | crc32 of the ids: u32
    32-bit words of each lane: u32 * lanes | words of lane 0, lane 1, ...
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
LANE_IDS = 256  # shorter stretches would cost more for their own ends than they save
MOST_IDS = 1 << 20
_MAGIC = b"IDRC"
_LOW = np.uint64(0xFFFFFFFF)
_WORD = np.uint64(32)
_ORDER_2_BITS = 19
_ORDER_2, _ORDER_1, _KNOWN, _NEW = range(4)


#: Which order codes an id, by 4 * (order 2 is right) + 2 * (order 1 is right) + (the id is known).
_ORDER = np.array([_NEW, _KNOWN, _ORDER_1, _ORDER_1, _ORDER_2, _ORDER_2, _ORDER_2, _ORDER_2], np.int32)


class _Model:
    """Predictions shared by all lanes.  Encoder and decoder make the same calls in the same order.

    A guess is kept as ``id << 3 | trust``; trust counts how often it held of late.
    """

    def __init__(self, lanes: int, n_ids: int):
        self.older = self.newer = np.zeros(lanes, np.int32)
        self.n_ids = n_ids
        self.tables = [np.zeros(1 << _ORDER_2_BITS, np.int32), np.zeros(n_ids, np.int32)]
        self.wins = np.tile(np.array([2, 2, 4, 1], np.int64), 128)
        self.counts, self.uncounted = np.zeros(n_ids, np.int64), []
        self.step = self.refresh_at = 0

    def predict(self) -> None:
        if self.step >= self.refresh_at:
            self._refresh()
            self.refresh_at = self.step + 1 + min(self.step // 4, 24)
        older, newer = self.older, self.newer
        mixed = older.view(np.uint32) * np.uint32(0x2F0B4C47) + newer.view(np.uint32) * np.uint32(0x9E3779B1)
        self.at = [mixed >> np.uint32(32 - _ORDER_2_BITS), newer]
        self.found = [table.take(at) for table, at in zip(self.tables, self.at)]
        self.trusts = [found & 7 for found in self.found]
        self.guesses = [found >> 3 for found in self.found]
        self.state = ((self.trusts[0] << 6) + (self.trusts[1] << 3)
                      + ((self.guesses[0] == self.guesses[1]).view(np.uint8) << 2))  # of four numbers each

    def _refresh(self) -> None:
        """Turn the counts so far into shares: 12 bits for the orders, 20 bits for the id within its order."""
        if self.uncounted:
            self.counts += np.bincount(np.concatenate(self.uncounted), minlength=self.n_ids)
            self.uncounted = []
        wins = self.wins.reshape(128, 4)
        share = wins * 4088 // wins.sum(1, keepdims=True) + 1
        share[:, _KNOWN] += 4096 - share.sum(1)
        self.order_share, self.order_start = share.ravel(), (np.cumsum(share, 1) - share).ravel()
        self.second, self.third, self.fourth = (np.repeat(self.order_start[k::4], 4).astype(np.int32) for k in (1, 2, 3))
        known = np.flatnonzero(self.counts)
        if len(known) > 1 << 15:
            known = np.sort(np.argsort(-self.counts, kind="stable")[:1 << 15])
        self.known = np.zeros(self.n_ids, bool)
        self.known[known] = True
        self.id_share, self.id_start = np.ones(self.n_ids + 1, np.int64), np.arange(self.n_ids + 1)
        self.id_share[-1], self.id_start[-1] = 1 << 20, 0  # of an id that its order alone tells
        self.slots = np.zeros(1 << 16, np.int32)
        if len(known):
            counts = self.counts[known]
            share = 1 + counts * ((1 << 16) - len(known)) // counts.sum()
            share[counts.argmax()] += (1 << 16) - share.sum()
            self.id_share[known] = share << 4
            self.id_start[known] = (np.cumsum(share) - share) << 4
            self.slots = np.repeat(known.astype(np.int32), share)

    def part(self, ids: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id's part of the probability, in units of 2**-32."""
        cell = self.state + order
        share, within = self.order_share.take(cell), np.where(order < _KNOWN, self.n_ids, ids)
        inner, offset = self.id_share.take(within), self.id_start.take(within)
        start = (self.order_start.take(cell) << 20) + share * offset
        return start.view(np.uint64), (share * inner).view(np.uint64)

    def learn(self, ids: np.ndarray, order: np.ndarray) -> None:
        self.wins += np.bincount(self.state + order, minlength=512)
        self.uncounted.append(ids)
        fresh = ids << 3
        for table, at, found, trust, guess in zip(self.tables, self.at, self.found, self.trusts, self.guesses):
            wrong = np.where(trust > 1, found - (trust + 1 >> 1), fresh)
            table[at] = np.where(guess == ids, found + (trust < 7), wrong)
        self.older, self.newer = self.newer, ids
        self.step += 1

    def keep(self, lanes: int) -> None:
        """Go on with the first lanes only."""
        self.older, self.newer = self.older[:lanes], self.newer[:lanes]


def _lengths(n: int) -> np.ndarray:
    lanes = max(1, min(LANES, n // LANE_IDS))
    return np.full(lanes, n // lanes) + (np.arange(lanes) < n % lanes)


def _by_step(ids: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The ids of a block with a row for each step and a column for each lane."""
    steps, longest = int(length[0]), int((length == length[0]).sum())
    rows, cut = np.zeros((steps, len(length)), np.int32), steps * longest
    rows[:, :longest] = ids[:cut].reshape(longest, steps).T
    rows[:-1, longest:] = ids[cut:].reshape(len(length) - longest, steps - 1).T
    return rows


def _by_lane(rows: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What ``_by_step`` was given."""
    longest = int((length == length[0]).sum())
    return np.concatenate([rows[:, :longest].T.ravel(), rows[:-1, longest:].T.ravel()])


def encode(ids: np.ndarray) -> bytes:
    """Code ids below ``MOST_IDS`` as one block."""
    ids = np.asarray(ids)
    if not len(ids):
        return struct.pack("<4sIII", _MAGIC, 0, 0, 0)
    if ids.min() < 0 or ids.max() >= MOST_IDS:
        raise ValueError(f"ids must lie between 0 and {MOST_IDS - 1}")
    n_ids, length = int(ids.max()) + 1, _lengths(len(ids))
    rows = _by_step(ids, length)
    model = _Model(len(length), n_ids)
    low, width = np.zeros(len(length), np.uint64), np.full(len(length), 0xFFFFFFFFFFFFFFFF, np.uint64)
    lanes, words = [], []
    for step in range(length[0]):
        live = len(length) if step < length[-1] else int((length > step).sum())
        if live < len(low):  # the last step of the longer lanes: the others end here
            lanes.append(np.arange(live, len(low)))
            words.append(_ending(low[live:]))
            low, width = low[:live], width[:live]
            model.keep(live)
        now = rows[step, :live]
        model.predict()
        right = [(guess == now).view(np.uint8) for guess in model.guesses]
        order = _ORDER.take((right[0] << 2) + (right[1] << 1) + model.known.take(now))
        start, size = model.part(now, order)
        unit = width >> _WORD
        low = low + unit * start
        width = unit * size
        short = np.flatnonzero(width <= _LOW)
        if len(short):
            at = low[short]
            lanes.append(short)
            words.append((at >> _WORD).astype(np.uint32))
            width[short] = np.minimum(width[short], _LOW - (at & _LOW) + np.uint64(1)) << _WORD
            low[short] = at << _WORD
        model.learn(now, order)
    lanes.append(np.arange(len(low)))
    words.append(_ending(low))
    lane, word = np.concatenate(lanes).astype(np.uint16), np.concatenate(words)  # short numbers sort faster
    sizes = np.bincount(lane, minlength=len(length)).astype("<u4")
    return (struct.pack("<4sIII", _MAGIC, len(ids), n_ids, zlib.crc32(ids.astype("<u4").tobytes()))
            + sizes.tobytes() + word[np.argsort(lane, kind="stable")].astype("<u4").tobytes())


def _ending(low: np.ndarray) -> np.ndarray:
    """The one word that, followed by zeros, lies within each lane's last range."""
    return ((low >> _WORD) + ((low & _LOW) > 0)).astype(np.uint32)


def decode(block: bytes) -> np.ndarray:
    """The ids of a block.  Raises ``ValueError`` if it is damaged."""
    magic, n, n_ids, crc = struct.unpack_from("<4sIII", block)
    if magic != _MAGIC:
        raise ValueError("not a block of coded ids")
    if not n:
        return np.zeros(0, np.int32)
    length = _lengths(n)
    n_lanes = len(length)
    sizes = np.frombuffer(block, "<u4", n_lanes, 16).astype(np.int64)
    if len(block) != 16 + 4 * (n_lanes + sizes.sum()):
        raise ValueError("a block of coded ids is cut off")
    words = np.concatenate([np.frombuffer(block, "<u4", offset=16 + 4 * n_lanes), [0]]).astype(np.uint64)
    at, end = np.cumsum(sizes) - sizes, np.cumsum(sizes)

    def take(lane):
        word = np.where(at[lane] < end[lane], words[np.minimum(at[lane], end[lane])], np.uint64(0))
        at[lane] += 1
        return word

    every = np.arange(n_lanes)
    code = (take(every) << _WORD) | take(every)  # less low: only the distance matters
    low, width = np.zeros(n_lanes, np.uint64), np.full(n_lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
    model, out = _Model(n_lanes, n_ids), np.zeros((length[0], n_lanes), np.int32)
    for step in range(length[0]):
        live = n_lanes if step < length[-1] else int((length > step).sum())
        if live < len(low):
            low, width, code = low[:live], width[:live], code[:live]
            model.keep(live)
        model.predict()
        unit = width >> _WORD
        place = np.minimum((code - low) // unit, _LOW).astype(np.int64)
        slot = (place >> 20).astype(np.int32)
        order = ((slot >= model.second.take(model.state)).view(np.int8) + (slot >= model.third.take(model.state))
                 + (slot >= model.fourth.take(model.state))).astype(np.int32)
        cell = model.state + order
        inner = (place - (model.order_start.take(cell) << 20)) // model.order_share.take(cell)
        guess = np.where(order == _ORDER_2, model.guesses[0], model.guesses[1])
        other = np.where(order == _KNOWN, model.slots.take(inner >> 4 & 0xFFFF), np.minimum(inner, n_ids - 1).astype(np.int32))
        now = np.where(order < _KNOWN, guess, other)
        start, size = model.part(now, order)
        low = low + unit * start
        width = np.maximum(unit * size, np.uint64(1))
        short = np.flatnonzero(width <= _LOW)
        if len(short):
            at_low = low[short]
            width[short] = np.minimum(width[short], _LOW - (at_low & _LOW) + np.uint64(1)) << _WORD
            low[short] = at_low << _WORD
            code[short] = (code[short] << _WORD) | take(short)
        out[step, :live] = now
        model.learn(now, order)
    out = _by_lane(out, length)
    if zlib.crc32(out.astype("<u4").tobytes()) != crc:
        raise ValueError("a block of coded ids fails its checksum")
    return out
