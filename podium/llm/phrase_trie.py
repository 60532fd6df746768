"""A double-array trie over byte strings, followed at many places of a text at once.

Every state has a base; the state after byte b is the slot ``base + b``, if
that slot names the state it was reached from. Two array reads thus replace a
search among children, and numpy does them for all places together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BYTES = 256
NONE = -1


class Trie(NamedTuple):
    base: np.ndarray   # per slot: where the slots of its children begin
    came: np.ndarray   # per slot: the slot before it, or NONE
    key: np.ndarray    # per slot: number of the key that ends here, or NONE

    def follow(self, states: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states, and which of them exist."""
        after = self.base[states] + letters
        return after, self.came[after] == states

    def state_after(self, prefix: bytes) -> int:
        """The state after ``prefix``, or NONE."""
        state = 0
        for letter in prefix:
            after = int(self.base[state]) + letter
            if self.came[after] != state:
                return NONE
            state = after
        return state


def _nodes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent and byte of every node but the root (0), level by level, and the last node of every key."""
    keys, last = np.arange(len(bounds) - 1), np.zeros(len(bounds) - 1, np.int64)
    parents, letters, count, depth = [np.zeros(1, np.int64)], [np.zeros(1, np.uint8)], 1, 0
    while True:
        keys = keys[bounds[keys + 1] - bounds[keys] > depth]
        if not len(keys):
            return np.concatenate(parents), np.concatenate(letters), last
        above, letter = last[keys], data[bounds[keys] + depth]
        fresh = np.ones(len(keys), bool)
        fresh[1:] = (above[1:] != above[:-1]) | (letter[1:] != letter[:-1])
        last[keys] = count - 1 + np.cumsum(fresh)
        parents.append(above[fresh])
        letters.append(letter[fresh])
        count, depth = count + len(parents[-1]), depth + 1


def build_trie(data: np.ndarray, bounds: np.ndarray) -> Trie:
    """The trie of distinct, non-empty keys ``data[bounds[i]:bounds[i + 1]]`` in byte order.

    States with many children take their slots first, while most are free: all
    that wait try a random base at once, those that meet no other keep it.
    States with one child then fill the gaps.
    """
    parents, letters, last = _nodes(data, bounds)
    families = np.flatnonzero(np.append(True, parents[2:] != parents[1:-1])) + 1 if len(parents) > 1 else np.empty(0, np.int64)
    sizes = np.diff(np.append(families, len(parents)))
    taken = np.zeros(len(parents) * 5 // 4 + 4 * BYTES, bool)
    taken[:BYTES] = True  # no child lives here, so base 0 leads nowhere
    base, draw = np.zeros(len(parents), np.int64), np.random.default_rng(0)
    for least in (128, 64, 32, 16, 8, 4, 2):
        waiting = np.flatnonzero((sizes >= least) & (sizes < 2 * least + (least == 128)))
        while len(waiting):
            size = sizes[waiting]
            first = np.cumsum(size) - size
            children = np.arange(size.sum()) + np.repeat(families[waiting] - first, size)
            tried = draw.integers(BYTES, len(taken) - BYTES, len(waiting))
            slots, owner = np.repeat(tried, size) + letters[children], np.repeat(np.arange(len(waiting)), size)
            claims = np.full(len(taken), NONE, np.int32)
            claims[slots] = owner
            good = np.logical_and.reduceat((claims[slots] == owner) & ~taken[slots], first)
            base[parents[families[waiting[good]]]] = tried[good]
            taken[slots[good[owner]]] = True
            if good.mean() < 0.1:
                taken = np.append(taken, np.zeros(len(taken) // 2, bool))
            waiting = waiting[~good]
    single = families[sizes == 1]
    gaps = np.flatnonzero(~taken)
    gaps = gaps[gaps < len(taken) - BYTES][:len(single)]
    if len(gaps) < len(single):
        gaps = np.append(gaps, len(taken) + np.arange(len(single) - len(gaps)))
    base[parents[single]] = gaps - letters[single]

    slots = base[parents] + letters
    slots[0] = 0
    length = int(max(slots.max(), base.max())) + BYTES
    trie = Trie(np.zeros(length, np.int32), np.full(length, NONE, np.int32), np.full(length, NONE, np.int32))
    trie.base[slots] = base
    trie.came[slots[1:]] = slots[parents[1:]]
    trie.key[slots[last]] = np.arange(len(last))
    return trie
