"""Lossless compression of token ids: a range coder driven by a mix of order-0 to order-2 predictions.

A block's ids are cut into lanes of equal length, and all lanes are coded in step, one id of each at a time, so each
step is a few numpy operations. The lanes have range coders of their own but learn one model together:

* order 2 and order 1 each predict one id, the last that followed the same two ids or the same id, with a
  confidence that counts how often this held lately;
* order 0 gives every id a share by how often the block had it so far;
* how much of the range each order gets is learned from how often it was right at these confidences.

A block starts from an empty model, so each can be decoded alone.
"""

from __future__ import annotations

import numpy as np

#: Ids per lane that are worth a lane's few bytes of overhead, and the most lanes.
LANE_IDS, MOST_LANES = 256, 4096
#: Ids must be smaller than this.
LARGEST_VOCABULARY = 1 << 18
#: Bits that divide the range among the orders.
ORDER_BITS = 10
PAIR_BITS = 18
#: Confidence has three bits, below those of the predicted id.
SURE = 7
#: The coder emits 16 bits once they are settled, and keeps a range of at least 32 bits.
WORD, SETTLED, LEAST = np.uint64(16), np.uint64(1 << 48), np.uint64(1 << 32)


class Model:
    """What a block's past ids say about the next id of each lane; encoder and decoder keep equal ones.

    Each lane's range has ``order_bits + id_bits`` bits: first the share of the order-2 prediction, then that of the
    order-1 prediction, then that of order 0, which all ids divide.
    """

    def __init__(self, vocabulary: int, lanes: int):
        self.vocabulary, self.id_bits = vocabulary, max(12, vocabulary.bit_length() + 2)
        self.bits = np.uint64(ORDER_BITS + self.id_bits)
        self.last, self.pair = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.after_last, self.after_pair = np.zeros(vocabulary, np.int32), np.zeros(1 << PAIR_BITS, np.int32)
        self.right = np.ones(2 * (SURE + 1) ** 2 * 3)
        self.seen, self.waiting = np.zeros(vocabulary, np.int64), [np.arange(0)]
        self.steps, self.next_shares, self.owner = 0, 0, None

    def predict(self) -> None:
        """Each lane's predictions ``first`` and ``second``, and the shares of the three orders."""
        if self.steps >= self.next_shares:
            self.seen += np.bincount(np.concatenate(self.waiting), minlength=self.vocabulary)
            self.waiting, self.owner = [np.arange(0)], None
            free = (1 << self.id_bits) - self.vocabulary
            self.size = 1 + self.seen * free // max(1, int(self.seen.sum()))
            self.begin = np.cumsum(self.size) - self.size
            self.next_shares = self.steps + 1 + self.steps // 6
        self.by_pair, self.by_last = self.after_pair[self.pair], self.after_last[self.last]
        self.first, self.second = self.by_pair >> 3, self.by_last >> 3
        self.state = 3 * ((((self.by_pair & SURE) << 3) + (self.by_last & SURE)) * 2 + (self.first == self.second))
        right = self.right.reshape(-1, 3)
        shares = 1 + (right * (((1 << ORDER_BITS) - 3) / right.sum(1, keepdims=True))).astype(np.int64)
        self.shares, self.before = shares.reshape(-1), (np.cumsum(shares, 1) - shares).reshape(-1)

    def order(self, ids: np.ndarray) -> np.ndarray:
        """0 or 1 where the first or else the second prediction is right, 2 elsewhere."""
        return np.where(self.first == ids, 0, 2 - (self.second == ids))

    def ranges(self, ids: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(begin, size) of each lane's id in its range."""
        rest, at = order == 2, self.state + order
        share = self.shares[at]
        begin = (self.before[at] << self.id_bits) + share * np.where(rest, self.begin[ids], 0)
        return begin.astype(np.uint64), (share * np.where(rest, self.size[ids], 1 << self.id_bits)).astype(np.uint64)

    def ids(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, order) of the ranges that hold each lane's position."""
        if self.owner is None:
            self.owner = np.repeat(np.arange(self.vocabulary, dtype=np.int32), self.size)
        part, rest = at >> self.id_bits, self.before[self.state + 2]
        order = (part >= self.before[self.state + 1]).astype(np.int64) + (part >= rest)
        inside = np.maximum(at - (rest << self.id_bits), 0) // self.shares[self.state + 2]
        found = self.owner[np.minimum(inside, len(self.owner) - 1)]
        return np.where(order == 2, found, np.where(order == 1, self.second, self.first)).astype(np.int64), order

    def learn(self, ids: np.ndarray, order: np.ndarray) -> None:
        """Takes up the id that each lane had. Where lanes share a context, the last one counts."""
        self.right += np.bincount(self.state + order, minlength=self.right.size)
        new = (ids << 3).astype(np.int32)
        for table, at, held, right in ((self.after_pair, self.pair, self.by_pair, order == 0), (self.after_last, self.last, self.by_last, self.second == ids)):
            sure = held & SURE
            table[at] = np.where(right, held + (sure < SURE), np.where(sure > 1, held - ((sure + 1) >> 1), new))
        self.waiting.append(ids)
        self.pair = ((self.last * 0x2545F491 + ids * 0x9E3779B1) >> 7) & ((1 << PAIR_BITS) - 1)
        self.last = ids
        self.steps += 1


def _settle(low: np.ndarray, size: np.ndarray, emit) -> None:
    """Shifts settled words out of the lanes' ranges; ``emit(lanes)`` is told whose, in order, before each shift."""
    lanes, lows, sizes = np.arange(len(low)), low, size
    while True:
        settled = (lows ^ (lows + sizes)) < SETTLED
        narrow = ~settled & (sizes < LEAST)
        if narrow.any():  # the range straddles a word's border: cut it there
            at = lanes[narrow]
            size[at] = (~low[at] + np.uint64(1)) & (LEAST - np.uint64(1))
        lanes = lanes[settled | narrow]
        if not len(lanes):
            return
        emit(lanes)
        lows, sizes = low[lanes] << WORD, size[lanes] << WORD
        low[lanes], size[lanes] = lows, sizes


def _lanes(count: int) -> int:
    return int(np.clip(count // LANE_IDS, 1, MOST_LANES))


def encode_ids(ids: np.ndarray) -> bytes:
    """The compressed form of a block of ids, which ``decode_ids`` needs with the number of ids."""
    count = len(ids)
    if not count:
        return b""
    vocabulary = int(ids.max()) + 1
    if vocabulary > LARGEST_VOCABULARY:
        raise ValueError(f"ids must be below {LARGEST_VOCABULARY}")
    lanes = _lanes(count)
    steps = -(-count // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[:count] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = Model(vocabulary, lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    owners, words = [], []

    def emit(at: np.ndarray) -> None:
        owners.append(at)
        words.append((low[at] >> np.uint64(48)).astype("<u2"))

    for now in table:
        model.predict()
        order = model.order(now)
        begin, share = model.ranges(now, order)
        size >>= model.bits
        low += begin * size
        size *= share
        _settle(low, size, emit)
        model.learn(now, order)
    for _ in range(4):
        emit(np.arange(lanes))
        low <<= WORD
    owner = np.concatenate(owners)
    stream = np.concatenate(words)[np.argsort(owner, kind="stable")]
    sizes = np.bincount(owner, minlength=lanes).astype("<u4")
    return np.uint32(vocabulary).tobytes() + sizes.tobytes() + stream.tobytes()


def decode_ids(data: bytes, count: int) -> np.ndarray:
    """The ids of a block."""
    if not count:
        return np.empty(0, np.uint32)
    lanes = _lanes(count)
    steps = -(-count // lanes)
    vocabulary = int(np.frombuffer(data, "<u4", 1)[0])
    sizes = np.frombuffer(data, "<u4", lanes, 4).astype(np.int64)
    words = np.frombuffer(data, "<u2", offset=4 + 4 * lanes).astype(np.uint64)
    at = np.cumsum(sizes) - sizes
    words = np.append(words, np.uint64(0))
    code = np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = code << WORD | words[at]
        at += 1
    model = Model(vocabulary, lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    table = np.empty((steps, lanes), np.uint32)

    def emit(who: np.ndarray) -> None:
        code[who] = code[who] << WORD | words[np.minimum(at[who], len(words) - 1)]
        at[who] += 1

    for step in range(steps):
        model.predict()
        size >>= model.bits
        now, order = model.ids(((code - low) // size).astype(np.int64))
        begin, share = model.ranges(now, order)
        low += begin * size
        size *= share
        _settle(low, size, emit)
        model.learn(now, order)
        table[step] = now
    return table.T.reshape(-1)[:count]
