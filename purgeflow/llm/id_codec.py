"""Lossless files of token ids: an adaptive context-mixing range coder in independent blocks.

Three predictions are mixed for each id: the id that last followed the previous two ids
(order 2), the one that last followed the previous id (order 1), and how often each id
has come so far (order 0). How often predictions of a given standing were right sets
their shares of the coding range; two that agree have a standing of their own.

Every block starts afresh and holds its own checksum, so blocks decode alone and in any
order. A block is cut into lanes that are coded in step, one id of each at a time, as
numpy vectors. Lanes share one model, which learns anew from all ids so far whenever
there are four times as many.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1 << 21
MAX_ID = 65_535

_LANES = 4_096           # most lanes of a block
_LANE_IDS = 128          # ids a lane has at least, if the block has as many
_LEARN = (1, 4, 16, 64)  # ids of each lane after which the model learns
_BITS2 = 17              # slots of the order-2 table
_SHARE, _SLOT = 12, 20   # bits of a share of the range, and of an id's part within order 0
_ROWS = 2                # steps modelled at once when coding
_W = np.uint64(32)
_FULL = np.uint64(1 << 32)


def _after_two(before1: np.ndarray, before2: np.ndarray) -> np.ndarray:
    """The order-2 slot of two previous ids."""
    return (before2 * 40_503 ^ before1) & (1 << _BITS2) - 1


def _followers(context: np.ndarray, ids: np.ndarray, slots: int) -> np.ndarray:
    """For each context the id that followed last, and in the lowest four bits its standing: how often it did."""
    last = np.zeros(slots, np.int64)
    last[context] = ids
    seen = np.bincount(context, minlength=slots)
    right = np.bincount(context[last.take(context) == ids], minlength=slots)
    return (last << 4 | right * 15 // (seen + 1)).astype(np.int32)


class _Model:
    """What a block's ids so far foretell; coder and decoder keep it in the same state."""

    def __init__(self):
        self.next1, self.next2 = np.zeros(MAX_ID + 1, np.int32), np.zeros(1 << _BITS2, np.int32)
        self.came = np.zeros((3, 512))   # by standing: order 2 right, only order 1 right, neither
        self._share(np.zeros(MAX_ID + 1, np.int64))

    def _share(self, seen: np.ndarray) -> None:
        """Deal out the coding range: by standing to the foretold ids and order 0, and within order 0 to each id."""
        size = 1 + seen * ((1 << _SLOT) - len(seen)) // max(1, int(seen.sum()))
        size[int(seen.argmax())] += (1 << _SLOT) - int(size.sum())
        self.slots = size
        # A foretold id has its share alone: the second half of these two tables.
        self.start = np.concatenate([np.cumsum(size) - size, np.zeros(len(size), np.int64)]).astype(np.int32)
        self.size = np.concatenate([size, np.ones(len(size), np.int64)]).astype(np.int32)
        came = self.came + np.array([[0.02], [0.02], [1]])
        two, one = 1 + (came[:2] / came.sum(axis=0) * ((1 << _SHARE) - 3)).astype(np.int64)
        self.none = (1 << _SHARE) - two - one
        self.limit2, self.limit1 = two << _SLOT, two + one << _SLOT
        self.base = np.concatenate([np.zeros(len(two), np.int64), self.limit2, self.limit1])
        self.times = np.concatenate([self.limit2, one << _SLOT, self.none])

    def part(self, case: np.ndarray, standing: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of parts of the range; case 0: order 2 was right, 1: only order 1, 2: neither."""
        which = (case << 9) + standing
        base, times = self.base.take(which, mode="clip"), self.times.take(which, mode="clip")
        start, size = self.start.take(entry, mode="clip"), self.size.take(entry, mode="clip")
        base += start * times
        times *= size
        return base.view(np.uint64), times.view(np.uint64)

    def predict(self, before1: np.ndarray, before2: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids foretold by order 1 and order 2, and their common standing."""
        entry1, entry2 = self.next1.take(before1, mode="clip"), self.next2.take(_after_two(before1, before2), mode="clip")
        id1, id2 = entry1 >> 4, entry2 >> 4
        return id1, id2, (entry2 & 15) << 5 | (entry1 & 15) << 1 | (id1 == id2)

    def learn(self, table: np.ndarray, known: int) -> None:
        """Learn from the ids so far, a row for each step; ``known`` rows were learnt from before."""
        before = np.concatenate([np.zeros((2, table.shape[1]), np.int64), table])
        ids, before1, before2 = table.ravel(), before[1:-1].ravel(), before[:-2].ravel()
        new = slice(known * table.shape[1], None)
        id1, id2, standing = self.predict(before1[new], before2[new])
        right2 = ids[new] == id2
        right1 = (ids[new] == id1) & ~right2
        for came, which in zip(self.came, (right2, right1, ~(right1 | right2))):
            came *= 0.25
            came += np.bincount(standing[which], minlength=512)
        self.next1 = _followers(before1, ids, MAX_ID + 1)
        self.next2 = _followers(_after_two(before1, before2), ids, 1 << _BITS2)
        self._share(np.bincount(ids, minlength=MAX_ID + 1))


def _shape(n: int) -> tuple[int, int]:
    """Steps and lanes of a block with n ids."""
    steps = -(-n // max(1, min(_LANES, n // _LANE_IDS)))
    return steps, -(-n // steps)


def _rounds(steps: int) -> list[tuple[int, int]]:
    """Runs of steps with the same model."""
    cuts = [0, *(x for x in _LEARN if x < steps), steps]
    return list(zip(cuts, cuts[1:]))


def _encode(ids: np.ndarray) -> np.ndarray:
    """The 32-bit words of a block."""
    steps, lanes = _shape(len(ids))
    table = np.zeros(steps * lanes, np.int64)
    table[:len(ids)] = ids
    before = np.zeros((steps + 2, lanes), np.int64)
    before[2:] = table.reshape(lanes, steps).T
    table, model = before[2:], _Model()
    out = np.zeros(lanes * (steps + 2), np.uint32)
    first = np.arange(lanes) * (steps + 2)
    at, given = first.copy(), []
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    for a, b in _rounds(steps):
        if a:
            model.learn(table[:a], known)
        known = a
        for k in range(a, b, _ROWS):
            rows = slice(k, min(k + _ROWS, b))
            now = table[rows]
            id1, id2, standing = model.predict(before[1:-1][rows], before[:-2][rows])
            case = (1 - (now == id2).view(np.int8)) * (2 - (now == id1).view(np.int8))
            starts, sizes = model.part(case.astype(np.int64), standing, now + ((case < 2).astype(np.int64) << 16))
            for start, size in zip(starts, sizes):
                unit = span >> _W
                start = start * unit
                low += start
                over = at[low < start] - 1   # carry into the words already given out
                while len(over):
                    out[over] += np.uint32(1)
                    over = over[out[over] == 0] - 1
                span = unit * size
                small = np.flatnonzero(span < _FULL)
                place, kept = at[small], low[small]
                out[place] = kept >> _W
                given.append(place)
                at[small] = place + 1
                low[small] = kept << _W
                span[small] <<= _W
    out[at], out[at + 1] = low >> _W, low & (_FULL - np.uint64(1))
    # Words stand in the order in which the decoder takes them: two of each lane, then one whenever a lane needs it.
    return out[np.concatenate([first, first + 1, *(x + 2 for x in given)])]


def _decode(data: np.ndarray, n: int) -> np.ndarray:
    """The n ids of a block."""
    steps, lanes = _shape(n)
    before, model = np.zeros((steps + 2, lanes), np.int64), _Model()
    table = before[2:]
    data = data.astype(np.uint64)
    code, at = data[:lanes] << _W | data[lanes:2 * lanes], 2 * lanes
    span = np.full(lanes, (1 << 64) - 1, np.uint64)
    for a, b in _rounds(steps):
        if a:
            model.learn(table[:a], known)
        known = a
        of_slot = np.repeat(np.arange(MAX_ID + 1, dtype=np.uint16), model.slots)
        for step in range(a, b):
            id1, id2, standing = model.predict(before[step + 1], before[step])
            limit1 = model.limit1.take(standing, mode="clip")
            unit = span >> _W
            place = (code // unit).view(np.int64)
            # All bits are set where order 2 was right, and where either was.
            two = place - model.limit2.take(standing, mode="clip") >> 63
            place -= limit1
            either = place >> 63
            # Exact in doubles, as both are whole numbers below 2**33; where either was right, this is the first slot.
            slot = (place / model.none.take(standing, mode="clip")).astype(np.int64)
            new = of_slot.take(slot, mode="clip").astype(np.int64)
            start, size = model.part(2 + two + either, standing, new - (either << 16))
            table[step] = new ^ ((new ^ id1 ^ ((id1 ^ id2) & two)) & either)
            code -= unit * start
            span = unit * size
            small = np.flatnonzero(span < _FULL)
            code[small] = code[small] << _W | data[at:at + len(small)]
            span[small] <<= _W
            at += len(small)
    return table.T.ravel()[:n].astype(np.uint32)


def encode_blocks(ids: np.ndarray, block: int = BLOCK_IDS) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Code ids (0 to 65,535). Returns the payload, and words of 32 bits and checksum of each block."""
    if len(ids) and int(ids.max()) > MAX_ID:
        raise ValueError("ids over 65,535 can't be coded")
    parts = [ids[i:i + block] for i in range(0, len(ids), block)]
    words = [_encode(x) for x in parts]
    sums = [zlib.crc32(x.astype("<u4").tobytes()) for x in parts]
    return b"".join(x.astype("<u4").tobytes() for x in words), np.array([len(x) for x in words], np.int64), np.array(sums, np.int64)


def decode_blocks(payload: bytes, words: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ids of all blocks in a row; ``counts`` has the ids in each. Raises if a block doesn't match its checksum."""
    data, out = np.frombuffer(payload, "<u4"), [np.zeros(0, np.uint32)]
    ends = np.cumsum(words)
    for i, (end, size, n) in enumerate(zip(ends.tolist(), words.tolist(), counts.tolist())):
        ids = _decode(data[end - size:end], n)
        if zlib.crc32(ids.astype("<u4").tobytes()) != int(sums[i]):
            raise ValueError(f"block {i} doesn't match its checksum")
        out.append(ids)
    return np.concatenate(out)
