"""A prefix tree of ordered sets, and the search for similar sets within one group.

Sets are sorted arrays of token numbers.  Sets that begin alike share a path, so their common overlap with a query is
counted once, and a subtree is left as soon as the tokens that remain cannot bring enough overlap.

Only sets unlike all earlier ones enter the tree.  The others hang on the similar set they were found by, stored as
differences from it.  By the triangle inequality of the Jaccard distance, a query can only be similar to such a member
if it is nearly similar to the set it hangs on, so no link between groups of sets is missed and dense groups are
settled without comparing all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLACK = 1e-9  # covers rounding in bounds; similarity itself is decided in whole numbers
MEMBERS_AT_ONCE = 512


def _found(tokens: np.ndarray, places: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return tokens[np.minimum(places, len(tokens) - 1)] == wanted


class Node:
    """A run of tokens that all sets below share, ``depth`` tokens from the root."""

    __slots__ = ("run", "depth", "low", "high", "owner", "kids")

    def __init__(self, run: np.ndarray, depth: int, low: int, high: int, owner: int | None, kids: dict[int, Node]):
        self.run, self.depth, self.low, self.high, self.owner, self.kids = run, depth, low, high, owner, kids


class SetTrie:
    """Distinct sets by their tokens in order; ``low`` and ``high`` bound the sizes of the sets below a node."""

    def __init__(self):
        self.kids: dict[int, Node] = {}

    def add(self, tokens: np.ndarray, owner: int) -> None:
        kids, at, size = self.kids, 0, len(tokens)
        while True:
            node = kids.get(int(tokens[at]))
            if node is None:
                kids[int(tokens[at])] = Node(tokens[at:], at, size, size, owner, {})
                return
            some = min(len(node.run), size - at)
            differ = np.flatnonzero(node.run[:some] != tokens[at : at + some])
            same = int(differ[0]) if len(differ) else some
            if same < len(node.run):
                rest = Node(node.run[same:], node.depth + same, node.low, node.high, node.owner, node.kids)
                node.run, node.owner, node.kids = node.run[:same], None, {int(rest.run[0]): rest}
            node.low, node.high = min(node.low, size), max(node.high, size)
            at += same
            if at == size:
                node.owner = owner
                return
            kids = node.kids

    def near(self, tokens: np.ndarray, share: float) -> Iterator[tuple[int, int]]:
        """(owner, overlap) of every set whose Jaccard similarity is at least ``share``; some below it may come too."""
        size, rate = len(tokens), share / (1 + share)
        stack = [(node, 0, 0) for node in self.kids.values()]
        while stack:
            node, overlap, at = stack.pop()
            if overlap + min(size - at, node.high - node.depth) < rate * (size + node.low) - SLACK:
                continue
            places = at + np.searchsorted(tokens[at:], node.run)
            hits = _found(tokens, places, node.run)
            overlap += int(np.count_nonzero(hits))
            at = int(places[-1]) + int(hits[-1])
            if node.owner is not None:
                yield node.owner, overlap
            stack.extend((kid, overlap, at) for kid in node.kids.values())


class Members:
    """Sets similar to one set of the tree, as the tokens they add to it and lack of it."""

    def __init__(self, centre: np.ndarray):
        self.centre, self.reach = centre, 0.0
        self.blocks: list[tuple[np.ndarray, ...]] = []  # tokens, member, sign; then sizes and names of members
        self.new: list[tuple[np.ndarray, np.ndarray, int, int]] = []

    def add(self, tokens: np.ndarray, name: int, distance: float) -> None:
        more = np.setdiff1d(tokens, self.centre, assume_unique=True)
        less = np.setdiff1d(self.centre, tokens, assume_unique=True)
        self.new.append((more, less, len(tokens), name))
        self.reach = max(self.reach, distance)
        if len(self.new) == MEMBERS_AT_ONCE:
            self.blocks.append(self._block())
            self.new = []

    def _block(self) -> tuple[np.ndarray, ...]:
        parts = [p for more, less, *_ in self.new for p in (more, less)]
        lengths = [len(p) for p in parts]
        kind = np.repeat(np.arange(len(parts)), lengths)
        sizes, names = (np.array([m[i] for m in self.new], dtype=np.int64) for i in (2, 3))
        return np.concatenate(parts), kind // 2, 1 - 2 * (kind % 2), sizes, names

    def similar(self, tokens: np.ndarray, overlap: int, percent: int) -> int | None:
        """The name of a member similar to a set that has ``overlap`` tokens in common with the centre."""
        for changed, member, sign, sizes, names in [*self.blocks, *([self._block()] if self.new else [])]:
            hits = _found(tokens, np.searchsorted(tokens, changed), changed)
            common = overlap + np.bincount(member[hits], sign[hits], len(sizes)).astype(np.int64)
            linked = np.flatnonzero(100 * common >= percent * (len(tokens) + sizes - common))
            if len(linked):
                return int(names[linked[0]])
        return None


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between distinct, sorted, non-empty sets that connect all pairs with a similarity of ``percent`` or more.

    Sets are best given with typical ones first, as the others then hang on few of them.
    """
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links: list[tuple[int, int]] = []

    def join(i: int, j: int) -> None:
        a, b = root(i), root(j)
        if a != b:
            parent[a] = b
            links.append((i, j))

    tree, held, radius, reach = SetTrie(), {}, 1 - percent / 100, 0.0
    for i, tokens in enumerate(sets):
        home, others = None, []
        for j, overlap in tree.near(tokens, 1 - radius - reach):
            union = len(tokens) + len(sets[j]) - overlap
            distance = 1 - overlap / union
            if 100 * overlap >= percent * union:
                join(i, j)
                home = min(home or (distance, j), (distance, j))
            else:
                others.append((distance, j, overlap))
        for distance, j, overlap in others:
            if root(i) != root(j) and j in held and distance <= radius + held[j].reach + SLACK:
                member = held[j].similar(tokens, overlap, percent)
                if member is not None:
                    join(i, member)
        if home:
            distance, j = home
            held.setdefault(j, Members(sets[j])).add(tokens, i, distance)
            reach = max(reach, distance)
        else:
            tree.add(tokens, i)
    return links
