"""Signature trees: similar sets by dual traversal, within one task.

A leaf holds one set as a bitmap of its hashed tokens, its size, and its excess:
how many tokens share a bit with another one. A node above holds the OR of its
children's bitmaps, their size range and their largest excess. Two sets below two
nodes have at most ``bits common to both bitmaps + smaller excess`` tokens in
common, so a pair of nodes is dropped when their smallest sets already need more.
Pairs of leaves that remain are compared exactly.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8
LEADERS = 4
FRONTIER = 1 << 16


class Sets:
    """Sorted sets of 64-bit tokens, held one after another."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.tokens = np.concatenate(sets) if sets else np.zeros(0, np.uint64)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.tokens[self.ends[i] - self.sizes[i]: self.ends[i]]

    def common(self, one: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The number of tokens that ``one`` shares with each non-empty set of ``others``."""
        sizes = self.sizes[others]
        first = np.cumsum(sizes) - sizes
        flat = self.tokens[np.arange(int(sizes.sum())) + np.repeat(self.ends[others] - sizes - first, sizes)]
        at = np.minimum(np.searchsorted(one, flat), len(one) - 1)
        return np.add.reduceat((one[at] == flat).astype(np.int64), first)


def similar(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the intersection is at least ``percent`` hundredths of the union."""
    return 100 * common >= percent * (a + b - common)


def link(sets: Sets, percent: int, side: np.ndarray | None = None) -> np.ndarray:
    """A component label for each non-empty set, where similar sets are linked.

    With ``side`` (booleans), only pairs with at least one true member are compared.
    The first few sets without a partner yet are compared with all others at once;
    in a group of near copies that joins most of them, and the tree skips pairs of
    nodes whose sets are in one component already.
    """
    n = len(sets.sizes)
    parent = np.arange(n)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def roots() -> np.ndarray:
        up = parent
        while not np.array_equal(up, up[up]):
            up = up[up]
        return up

    def join(i: int, others: np.ndarray) -> None:
        for j in others:
            a, b = root(i), root(int(j))
            parent[max(a, b)] = min(a, b)

    def compare(i: int, others: np.ndarray) -> None:
        if len(others):
            hit = similar(sets.common(sets[i], others), sets.sizes[i], sets.sizes[others], percent)
            join(i, others[hit])

    wanted = np.ones(n, bool) if side is None else side
    led = np.zeros(n, bool)
    for _ in range(min(LEADERS, n)):
        single = np.flatnonzero(wanted & ~led & (roots() == np.arange(n)))
        if not len(single):
            break
        led[single[0]] = True
        compare(int(single[0]), np.flatnonzero(np.arange(n) != single[0]))

    label = roots()
    if len(np.unique(label)) == 1:
        return label
    grouped = np.where(np.bincount(label, minlength=n)[label] > 1, label, n)
    order = np.lexsort((sets.tokens[sets.ends - sets.sizes], sets.sizes, grouped, ~wanted))
    levels = _tree(sets, order, label, wanted)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        depth, a, b = stack.pop()
        if len(a) > FRONTIER:
            stack += [(depth, a[k: k + FRONTIER], b[k: k + FRONTIER]) for k in range(0, len(a), FRONTIER)]
            continue
        keep = _may_match(levels[depth], a, b, percent)
        a, b = a[keep], b[keep]
        if not len(a):
            continue
        if depth == 0:
            now = roots()
            x, y = order[a], order[b]
            open_ = (now[x] != now[y]) & (x != y)
            x, y = x[open_], y[open_]
            by = np.argsort(x, kind="stable")
            for part in np.split(by, np.flatnonzero(np.diff(x[by])) + 1):
                if len(part):
                    compare(int(x[part[0]]), y[part])
            continue
        width = len(levels[depth - 1]["low"])
        below = np.arange(FAN_OUT)
        left = np.repeat(a * FAN_OUT, FAN_OUT * FAN_OUT) + np.tile(np.repeat(below, FAN_OUT), len(a))
        right = np.repeat(b * FAN_OUT, FAN_OUT * FAN_OUT) + np.tile(np.tile(below, FAN_OUT), len(b))
        real = (left < width) & (right < width) & (left <= right)
        stack.append((depth - 1, left[real], right[real]))
    return roots()


def _tree(sets: Sets, order: np.ndarray, label: np.ndarray, wanted: np.ndarray) -> list[dict[str, np.ndarray]]:
    """The levels of the tree, leaves first."""
    bits = 1 << max(8, int(2 * np.median(sets.sizes)).bit_length())
    bitmap = np.zeros((len(order), bits // 64), np.uint64)
    for start in range(0, len(order), 4096):  # bounds the memory of the unpacked bits
        part = order[start: start + 4096]
        plain = np.zeros((len(part), bits), bool)
        for row, i in enumerate(part):
            plain[row, (sets[i] >> np.uint64(7)) % np.uint64(bits)] = True
        bitmap[start: start + len(part)] = np.packbits(plain, axis=1).view(np.uint64)
    size = sets.sizes[order]
    level = {"bits": bitmap, "low": size, "high": size, "label": label[order], "wanted": wanted[order],
             "excess": size - np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)}
    levels = [level]
    while len(level["low"]) > 1:
        cuts = np.arange(0, len(level["low"]), FAN_OUT)
        first, last = (f.reduceat(level["label"], cuts) for f in (np.minimum, np.maximum))
        level = {"bits": np.bitwise_or.reduceat(level["bits"], cuts, axis=0),
                 "low": np.minimum.reduceat(level["low"], cuts), "high": np.maximum.reduceat(level["high"], cuts),
                 "label": np.where((first == last) & (first >= 0), first, -1),
                 "wanted": np.logical_or.reduceat(level["wanted"], cuts),
                 "excess": np.maximum.reduceat(level["excess"], cuts)}
        levels.append(level)
    return levels


def _may_match(level: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which node pairs can hold a similar pair of sets that is not joined yet."""
    low_a, low_b = level["low"][a], level["low"][b]
    keep = (100 * level["high"][a] >= percent * low_b) & (100 * level["high"][b] >= percent * low_a)
    keep &= (level["label"][a] != level["label"][b]) | (level["label"][a] < 0)
    keep &= level["wanted"][a] | level["wanted"][b]
    at = np.flatnonzero(keep)
    for k in range(0, len(at), 4096):
        part = at[k: k + 4096]
        shared = np.bitwise_count(level["bits"][a[part]] & level["bits"][b[part]]).sum(axis=1, dtype=np.int64)
        most = shared + np.minimum(level["excess"][a[part]], level["excess"][b[part]])
        keep[part] = (100 + percent) * most >= percent * (low_a[part] + low_b[part])
    return keep
