"""Adaptive context-mixing range coder for token ids.

Ids are cut into blocks of equal length. Every block starts with a fresh model and has its
own check sum, so it can be decoded without the others; the blocks are coded side by side,
one id of each per step, so that numpy works on all of them at once.

Three predictions of the next id are mixed: the id that last followed the previous two ids
(order 2), the one that last followed the previous id (order 1), and how often each id
occurs in all blocks (order 0, counted beforehand and stored once). How far orders 1 and 2
are trusted adapts to how often predictions with as many hits before came true.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Chances of the three orders are parts of 2**16, those of single ids in order 0 parts of 2**20.
_MIX, _ALL = 16, 20
#: The part of 2**16 that orders 1 and 2 together can take.
_MOST = 60 << 10
#: Slots for contexts per block, as a power of two.
_SLOTS = 9
_WORD, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
_START = struct.Struct("<IIII")


def _counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur, and their chances in parts of 2**20, each at least one part."""
    counts = np.bincount(ids)
    found = np.flatnonzero(counts)
    counts = counts[found]
    shares = counts * ((1 << _ALL) - len(found)) // counts.sum() + 1
    shares[np.argmax(shares)] += (1 << _ALL) - shares.sum()
    return found.astype("<u4"), shares.astype("<u4")


class _Model:
    """The chances of the next id in each of many blocks."""

    def __init__(self, blocks: int, found: np.ndarray, shares: np.ndarray):
        size = np.zeros(int(found[-1]) + 1, np.int64)
        size[found] = shares
        #: Start and size of each id's part of order 0.
        self.start, self.size = (np.cumsum(size) - size).astype(np.uint64), size.astype(np.uint64)
        lanes = np.arange(blocks)
        self.first, self.states = lanes << _SLOTS, lanes << 3
        self.seen = [np.zeros(blocks << _SLOTS, np.int32) for _ in range(2)]
        self.trust = [np.full(blocks << 3, 1 << 12) for _ in range(2)]
        self.last = self.before = np.zeros(blocks, np.int64)

    def predict(self, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Splits chances of the given size.

        Returns what falls to order 2, what falls to order 1, and the size of one part of order 0.
        """
        mask = (1 << _SLOTS) - 1
        one = self.last * 40503
        two = one + self.before * 52711
        self.slots = self.first + (one >> 7 & mask), self.first + (two >> 7 & mask)
        self.found = [seen[slots] for seen, slots in zip(self.seen, self.slots)]
        self.state = [self.states + (found & 7) for found in self.found]
        self.one, self.two = (found >> 3 for found in self.found)
        self.held = [trust[state] for trust, state in zip(self.trust, self.state)]
        p2 = self.held[1]
        p1 = (_MOST - p2) * self.held[0] >> _MIX
        unit = size >> np.uint64(_MIX)
        p0 = ((1 << _MIX) - p1 - p2).view(np.uint64)
        return unit * p2.view(np.uint64), unit * p1.view(np.uint64), unit * p0 >> np.uint64(_ALL)

    def learn(self, ids: np.ndarray) -> list[np.ndarray]:
        """Takes in the next ids; returns whether orders 1 and 2 expected them."""
        hits = [ids == self.one, ids == self.two]
        fresh = (ids << 3).astype(np.int32)
        for order, (hit, found, held) in enumerate(zip(hits, self.found, self.held)):
            self.seen[order][self.slots[order]] = np.where(hit, found | 1 | (found & 3) << 1, fresh)
            self.trust[order][self.state[order]] = held + ((hit * 57344 - held + 64) >> 5)
        self.before, self.last = self.last, ids
        return hits


def encode(ids: np.ndarray, length: int) -> bytes:
    """Codes `ids` (below 2**28) in blocks of `length`; zeros fill up the last block."""
    blocks = max(1, -(-len(ids) // length))
    grid = np.zeros(blocks * length, np.int64)
    grid[: len(ids)] = ids
    found, shares = _counted(grid)
    model = _Model(blocks, found, shares)
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    lanes, words, carries, used = [], [], [], np.zeros(blocks, np.int64)
    for now in np.ascontiguousarray(grid.reshape(blocks, length).T):
        two, one, part = model.predict(size)
        is_one, is_two = model.learn(now)
        counted = one + two + part * model.start[now]
        add = np.where(is_two, 0, np.where(is_one, two, counted))
        size = np.where(is_two, two, np.where(is_one, one, part * model.size[now]))
        low += add
        carried = np.flatnonzero(low < add)
        carries.append((carried, used[carried] - 1))
        full = np.flatnonzero(size <= _LOW)
        lanes.append(full)
        out = low[full]
        words.append(out >> _WORD)
        low[full] = out << _WORD
        size[full] <<= _WORD
        used[full] += 1
    every = np.arange(blocks)
    order = np.argsort(np.concatenate([*lanes, every, every]).astype(np.uint16 if blocks < 65536 else np.int64), kind="stable")
    data = np.concatenate([*words, low >> _WORD, low & _LOW]).astype("<u4")[order]
    stops = np.cumsum(used + 2)
    starts = stops - used - 2
    at = np.concatenate([starts[carried] + place for carried, place in carries])
    while len(at):  # a carry goes into the words put out before it, and on from a word that overflows
        at, times = np.unique(at, return_counts=True)
        data[at] += times.astype("<u4")
        at = at[data[at] < times] - 1
    sums = np.array([zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, stops)], "<u4")
    counted = zlib.compress(np.diff(found, prepend=np.uint32(0)).tobytes() + shares.tobytes())
    head = _START.pack(len(ids), length, len(counted), zlib.crc32(counted))
    return b"".join([head, counted, (used + 2).astype("<u4").tobytes(), sums.tobytes(), data.tobytes()])


def decode(data: bytes) -> np.ndarray:
    """The ids that `encode` coded. A block that does not match its check sum is an error."""
    n, length, at, stated = _START.unpack_from(data)
    counted, rest = data[_START.size : _START.size + at], data[_START.size + at :]
    if zlib.crc32(counted) != stated:
        raise ValueError("the counts of the coded ids do not match their check sum")
    steps, shares = np.frombuffer(zlib.decompress(counted), "<u4").reshape(2, -1)
    found = np.cumsum(steps, dtype=np.uint32)
    blocks = max(1, -(-n // length))
    used, sums = np.frombuffer(rest, "<u4", 2 * blocks).astype(np.int64).reshape(2, blocks)
    words = np.frombuffer(rest, "<u4", offset=8 * blocks)
    at = np.cumsum(used) - used
    for block, (start, count) in enumerate(zip(at, used)):
        if zlib.crc32(words[start : start + count].tobytes()) != sums[block]:
            raise ValueError(f"block {block} of the coded ids does not match its check sum")
    words = np.append(words, np.uint32(0))
    code = words[at].astype(np.uint64) << _WORD | words[at + 1]
    at += 2
    size = np.full(blocks, 2**64 - 1, np.uint64)
    model, out = _Model(blocks, found, shares), np.zeros((length, blocks), np.uint32)
    id_at, last = np.repeat(found, shares), np.uint64((1 << _ALL) - 1)
    for now in out:
        two, one, part = model.predict(size)
        end = one + two
        is_two, guessed = code < two, code < end
        counted = id_at[np.where(guessed, 0, np.minimum((code - end) // part, last)).view(np.int64)]
        ids = np.where(guessed, np.where(is_two, model.two, model.one), counted)
        code -= np.where(guessed, np.where(is_two, 0, two), end + part * model.start[counted])
        size = np.where(guessed, np.where(is_two, two, one), part * model.size[counted])
        full = np.flatnonzero(size <= _LOW)
        code[full] = code[full] << _WORD | words[at[full]]
        at[full] += 1
        size[full] <<= _WORD
        model.learn(ids)
        now[:] = ids
    return out.T.reshape(-1)[:n]
