"""Suffix trees over sequences of numbers, and how far two places read the same."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _ukkonen(text: Sequence[int]) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
    """Edges (start and end in the text) and children of all nodes; leaves have no children."""
    size = len(text)
    starts, ends, links, children = [0], [0], [0], [{}]
    node = edge = length = pending = 0
    for at, symbol in enumerate(text):
        unlinked = 0
        pending += 1
        while pending:
            if not length:
                edge = at
            below = children[node].get(text[edge])
            if below is None:
                children[node][text[edge]] = len(starts)
                starts.append(at)
                ends.append(size)
                links.append(0)
                children.append(None)
                if unlinked:
                    links[unlinked] = node
                    unlinked = 0
            else:
                start = starts[below]
                span = min(ends[below], at + 1) - start
                if length >= span:
                    edge, length, node = edge + span, length - span, below
                    continue
                if text[start + length] == symbol:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                middle = len(starts)
                children[node][text[edge]] = middle
                starts += [start, at]
                ends += [start + length, size]
                links += [0, 0]
                children += [{text[start + length]: below, symbol: middle + 1}, None]
                starts[below] = start + length
                if unlinked:
                    links[unlinked] = middle
                unlinked = middle
            pending -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = at - pending + 1
    return starts, ends, children


class SuffixTree:
    """The suffix tree of a sequence of positive numbers, built in one pass from left to right.

    A tour of the tree meets the suffixes in order.  Where two of them part is the
    highest node the tour passes between them, which a table of minima over all
    stretches of doubling length tells at once.
    """

    def __init__(self, text: Sequence[int]):
        self.size = len(text)
        self._tree = _ukkonen([*text, 0])
        order, gaps = self._tour()
        self.ranks = np.empty(len(order), np.int64)
        self.ranks[order] = np.arange(len(order))
        levels = [gaps]
        while (step := 1 << (len(levels) - 1)) * 2 <= len(gaps):
            last = levels[-1].copy()
            np.minimum(last[:-step], last[step:], out=last[:-step])
            levels.append(last)
        self._minima = np.stack(levels)

    def _tour(self) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order, each with the length it shares with the one before."""
        starts, ends, children = self._tree
        order, gaps = [], []
        waiting = [(0, 0, 0)]
        while waiting:
            node, depth, gap = waiting.pop()
            depth += ends[node] - starts[node]
            below = children[node]
            if below is None:
                order.append(self.size + 1 - depth)
                gaps.append(gap)
                continue
            *others, first = sorted(below, reverse=True)
            for symbol in others:
                waiting.append((below[symbol], depth, depth))
            waiting.append((below[first], depth, gap))
        return np.array(order, np.int64), np.array(gaps, np.int32)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes from ``a`` and from ``b`` (never the same) have in common."""
        low, high = np.minimum(self.ranks[a], self.ranks[b]) + 1, np.maximum(self.ranks[a], self.ranks[b])
        level = np.frexp(high - low + 1)[1] - 1
        return np.minimum(self._minima[level, low], self._minima[level, high - (1 << level) + 1]).astype(np.int64)
