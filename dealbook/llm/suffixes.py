"""Suffix sorting by induction, with queues that go to disk.

The suffixes of many short strings are sorted together. A suffix is of type L if
the one that starts a byte later is smaller, else of type S. Once the leftmost
S suffixes of each run are in order, one pass in rising order induces all L
suffixes and one in falling order all S suffixes: what a pass takes from its queue
of the smallest byte tells the order of the suffixes one byte longer, which join
the queues of their own first bytes. Each queue entry carries a place and the
length of the prefix that it has in common with the entry before it.

Queues are first in, first out for each byte, so a priority queue takes no
comparisons, and whole stretches of a queue are handled at once. Entries beyond
HELD_BYTES wait in a temporary file that ends with the task, like Spark's own spill.
"""

import tempfile

import numpy as np

HELD_BYTES = 64_000_000
SYMBOLS = 257


class ByteQueues:
    """A queue of (place, common prefix) arrays for each symbol."""

    def __init__(self, held_bytes: int = HELD_BYTES):
        self.room = held_bytes
        self.file = None
        self.waiting: list[list] = [[] for _ in range(SYMBOLS)]

    def push(self, symbol: int, places: np.ndarray, common: np.ndarray) -> None:
        size = places.nbytes + common.nbytes
        if size <= self.room:
            self.room -= size
            self.waiting[symbol].append((places, common))
            return
        self.file = self.file or tempfile.TemporaryFile()
        self.waiting[symbol].append((self.file.seek(0, 2), len(places)))
        self.file.write(places.tobytes())
        self.file.write(common.tobytes())

    def pop(self, symbol: int) -> tuple[np.ndarray, np.ndarray] | None:
        """All that waits for a symbol, in the order it came."""
        parts, self.waiting[symbol] = self.waiting[symbol], []
        for n, (first, second) in enumerate(parts):
            if isinstance(first, int):
                self.file.seek(first)
                parts[n] = (
                    np.frombuffer(self.file.read(4 * second), np.int32),
                    np.frombuffer(self.file.read(second), np.uint8),
                )
            else:
                self.room += first.nbytes + second.nbytes
        return tuple(np.concatenate(x) for x in zip(*parts)) if parts else None


class SuffixOrder:
    """Induced sorting of the suffixes of data[starts:starts + sizes], none
    empty. Common prefixes are counted up to `length`."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray, length: int, held_bytes: int = HELD_BYTES):
        self.length, self.held_bytes = length, held_bytes
        self.ends = np.cumsum(sizes + 1) - 1
        # Bytes count from 1; a 0 ends each string.
        self.text = np.zeros(len(data) + len(sizes) + length, np.int16)
        inner = np.ones(len(data) + len(sizes), bool)
        inner[self.ends] = False
        self.size = len(inner)
        self.text[: self.size][inner] = data.astype(np.int16) + 1
        text = self.text[: self.size]
        step = np.append(np.sign(text[1:] - text[:-1]), np.int16(1))
        # Where two neighbours are equal, the next difference decides.
        decides = np.where(step != 0, np.arange(self.size), self.size)
        self.rising = step[np.minimum.accumulate(decides[::-1])[::-1]] > 0
        self.rising[self.ends] = True
        self.seeds = np.flatnonzero(self.rising[1:] & ~self.rising[:-1]).astype(np.int32) + 1

    def common(self, a: int, b: int) -> int:
        """The length of the common prefix of the suffixes at a and b."""
        one, other = self.text[a : a + self.length], self.text[b : b + self.length]
        stops = np.flatnonzero((one != other) | (one == 0))
        return int(stops[0]) if len(stops) else self.length

    def sorted_seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """The seeds in the order of their first `length` bytes, each with its common
        prefix with the one before. Seven bytes are compared at a time, and only
        seeds that are still alike are sorted again."""
        one = np.concatenate([self.text, np.zeros(7, np.int16)]).astype(np.int64)
        two = one[:-1] << 9 | one[1:]
        four = two[:-2] << 18 | two[2:]
        seven = four[:-3] << 27 | two[4:-1] << 9 | one[6:]
        seeds = self.seeds[np.argsort(seven[self.seeds], kind="stable")]
        common, alike = np.zeros(len(seeds), np.int64), np.ones(len(seeds), bool)
        alike[:1] = False
        tied, depth = np.arange(len(seeds)), 0
        while len(tied) and depth < self.length:
            words = seven[seeds[tied] + depth]
            if depth:
                group = np.cumsum(~alike)[tied]
                order = np.lexsort((words, group))
                seeds[tied], words = seeds[tied[order]], words[order]
            at = np.flatnonzero(alike[tied[1:]]) + 1
            differ = words[at] ^ words[at - 1]
            common[tied[at]] = depth + sum((differ < 1 << 9 * k).astype(np.int64) for k in range(1, 7)) + (differ == 0)
            alike[tied[at]] = differ == 0
            after = np.append(alike[1:], False)
            tied = np.flatnonzero(alike | after)
            depth += 7
        # A string's end is like no other.
        left = self.ends[np.searchsorted(self.ends, seeds)] - seeds
        return seeds, np.minimum(np.minimum(common, left), self.length).astype(np.uint8)

    def induce(self, seeds: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes in order, each with its common prefix with the one before."""
        cut = np.searchsorted(self.text[seeds], np.arange(SYMBOLS + 1))
        falling, queues = ByteQueues(self.held_bytes), ByteQueues(self.held_bytes)
        spread = _Spread(self, queues, ~self.rising)
        for symbol in range(SYMBOLS):
            before = None
            while (wave := queues.pop(symbol)) is not None:
                falling.push(symbol, *wave)
                spread(*wave)
                before = wave[0][-1]
            some, shared = seeds[cut[symbol] : cut[symbol + 1]], common[cut[symbol] : cut[symbol + 1]].copy()
            if len(some):
                shared[0] = self.common(before, some[0]) if before is not None else 0
                spread(some, shared)

        queues = ByteQueues(self.held_bytes)
        spread = _Spread(self, queues, self.rising)
        # Nothing follows the last end mark, so nothing would induce it.
        queues.push(0, np.array([self.size - 1], np.int32), np.zeros(1, np.uint8))
        found = []
        for symbol in range(SYMBOLS - 1, -1, -1):
            before, up = None, []
            while (wave := queues.pop(symbol)) is not None:
                up.append(wave)
                spread(*wave)
                before = wave[0][-1]
            down = falling.pop(symbol)
            seam = 0
            if down is not None:
                if before is not None:
                    seam = self.common(before, down[0][-1])
                spread(down[0][::-1], _after(seam, down[1]))
            # What was found in falling order is turned round; each common prefix
            # then belongs to the entry on its other side.
            if up:
                places, shared = (np.concatenate(x) for x in zip(*up))
                found.append((places[::-1], _after(seam, shared)))
            if down is not None:
                found.append(down)
        return tuple(np.concatenate(x) for x in zip(*found[::-1]))


class _Spread:
    """Sends the suffixes one byte longer than those of a wave to their queues."""

    def __init__(self, order: SuffixOrder, queues: ByteQueues, wanted: np.ndarray):
        self.order, self.queues, self.wanted = order, queues, wanted
        self.least = np.full(SYMBOLS, 255, np.uint8)
        self.begun = np.zeros(SYMBOLS, bool)

    def __call__(self, places: np.ndarray, common: np.ndarray) -> None:
        """common: with the entry before, in the order of the whole pass."""
        longer = places - 1
        at = np.flatnonzero(self.wanted[longer] & (places > 0))
        if not len(at):
            self.least = np.minimum(self.least, common.min())
            return
        symbols = self.order.text[longer[at]]
        by_symbol = np.argsort(symbols, kind="stable")
        at, symbols = at[by_symbol], symbols[by_symbol]
        first = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
        heads = symbols[first]
        # The smallest common prefix since the last entry with the same symbol.
        since = np.concatenate([[0], at[:-1] + 1])
        since[first] = 0
        shared = _range_minimum(common, since, at)
        shared[first] = np.minimum(shared[first], self.least[heads])
        shared = np.minimum(shared, self.order.length - 1) + np.uint8(1)
        shared[first[~self.begun[heads]]] = 0
        self.least = np.minimum(self.least, common.min())
        last = np.append(first[1:], len(at)) - 1
        rest = at[last] + 1
        self.least[heads] = 255
        more = rest < len(common)
        if more.any():
            end = np.full(int(more.sum()), len(common) - 1)
            self.least[heads[more]] = _range_minimum(common, rest[more], end)
        self.begun[heads] = True
        for symbol, a, b in zip(heads.tolist(), first.tolist(), (last + 1).tolist()):
            self.queues.push(symbol, longer[at[a:b]].astype(np.int32), shared[a:b])


def _after(first: int, common: np.ndarray) -> np.ndarray:
    """common for the entries in turned order, of which the first gets `first`."""
    turned = np.roll(common[::-1], 1)
    turned[0] = first
    return turned


def _range_minimum(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The minimum of values[first:last + 1] for each pair."""
    out = np.empty(len(first), values.dtype)
    level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    table, width = values, 1
    for k in range(int(level.max(initial=-1)) + 1):
        some = np.flatnonzero(level == k)
        out[some] = np.minimum(table[first[some]], table[last[some] - width + 1])
        if 2 * width <= len(values):
            table = np.minimum(table[:-width], table[width:])
        width *= 2
    return out


def equal_windows(data: np.ndarray, sizes: np.ndarray, length: int, held_bytes: int = HELD_BYTES) -> np.ndarray:
    """data holds strings of these sizes, none empty, one after the other. Returns
    for each byte a number that is the same where equal strings of `length` bytes
    begin; it means nothing where fewer bytes are left in the string."""
    order = SuffixOrder(data, sizes, length, held_bytes)
    places, common = order.induce(*order.sorted_seeds())
    group = np.zeros(order.size, np.int64)
    group[places] = np.cumsum(common < length)
    return np.delete(group, order.ends)
