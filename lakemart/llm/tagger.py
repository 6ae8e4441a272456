"""A character tagger in numpy: a bidirectional LSTM under a conditional random field.

Texts are read as character classes, so the model learns the shape of a span
and not its letters.  Training fits all weights to labelled spans by gradient
descent on the exact likelihood of the tag sequence; decoding returns the best
spans of each window with how much each gains over leaving it out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters with a class of their own; the other classes are padding, digits, small and capital letters, the rest.
OWN_CLASS = "@.+-() _%,:/#[]\n"
_PAD, _DIGIT, _SMALL, _CAPITAL, _REST = range(5)
CLASSES = 5 + len(OWN_CLASS)

_TABLE = np.full(256, _REST, np.int8)
_TABLE[ord("0") : ord("9") + 1] = _DIGIT
_TABLE[ord("a") : ord("z") + 1] = _SMALL
_TABLE[ord("A") : ord("Z") + 1] = _CAPITAL
_TABLE[[ord(c) for c in OWN_CLASS]] = np.arange(5, CLASSES)


def classes(text: str, width: int) -> np.ndarray:
    """The class of each character, padded to ``width``.  Letters beyond ASCII count as small letters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")[:width]
    out = np.full(width, _PAD, np.int8)
    out[: len(codes)] = np.where(codes < 256, _TABLE[codes & 255], _SMALL)
    out[: len(codes)][(codes >= 0xC0) & (codes < 256)] = _SMALL
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(x: np.ndarray, w: dict, side: str) -> tuple[np.ndarray, list]:
    """Hidden states (time, batch, hidden) for classes x (time, batch), with what the gradient needs."""
    wx, wh = w["x" + side], w["h" + side]
    size = wh.shape[0]
    h = c = np.zeros((x.shape[1], size), np.float32)
    states, kept = [], []
    for step in x:
        gates = wx[step] + h @ wh
        i, f, o = np.split(_sigmoid(gates[:, : 3 * size]), 3, axis=1)
        g = np.tanh(gates[:, 3 * size :])
        before, c = (h, c), f * c + i * g
        t = np.tanh(c)
        h = o * t
        states.append(h)
        kept.append((before, i, f, o, g, t))
    return np.stack(states), kept


def _lstm_gradient(x: np.ndarray, w: dict, side: str, kept: list, dh_out: np.ndarray, grads: dict) -> None:
    wh = w["h" + side]
    dwh, steps = np.zeros_like(wh), []
    dh = dc = np.zeros(dh_out.shape[1:], np.float32)
    for k in range(len(x) - 1, -1, -1):
        (h_before, c_before), i, f, o, g, t = kept[k]
        dh = dh + dh_out[k]
        dc = dc + dh * o * (1 - t * t)
        gates = np.concatenate(
            [dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * t * o * (1 - o), dc * i * (1 - g * g)], axis=1
        )
        steps.append(gates)
        dwh += h_before.T @ gates
        dh, dc = gates @ wh.T, dc * f
    seen = np.eye(CLASSES, dtype=np.float32)[x[::-1].ravel()]
    grads["x" + side], grads["h" + side] = seen.T @ np.concatenate(steps), dwh


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class SpanTagger:
    """Finds spans of the given kinds.  Tag 0 is outside; a kind has a tag for its first and one for further characters."""

    kinds: tuple[str, ...]
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, kinds: tuple[str, ...], hidden: int = 20, seed: int = 5) -> SpanTagger:
        rng, tags = np.random.default_rng(seed), 1 + 2 * len(kinds)
        shapes = {
            "xf": (CLASSES, 4 * hidden),
            "hf": (hidden, 4 * hidden),
            "xb": (CLASSES, 4 * hidden),
            "hb": (hidden, 4 * hidden),
            "out": (2 * hidden, tags),
            "bias": (tags,),
            "steps": (tags, tags),
        }
        return cls(kinds, {k: (rng.normal(size=s) * 0.2).astype(np.float32) for k, s in shapes.items()})

    def _barred(self) -> np.ndarray:
        """Steps no tag sequence takes: into the inside of a kind from anywhere but that kind."""
        tags = 1 + 2 * len(self.kinds)
        barred = np.zeros((tags, tags), np.float32)
        for inside in range(2, tags, 2):
            barred[:, inside] = -1e4
            barred[[inside - 1, inside], inside] = 0
        return barred

    def _emissions(self, x: np.ndarray):
        w = self.weights
        ahead, kept_a = _lstm(x, w, "f")
        back, kept_b = _lstm(x[::-1], w, "b")
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states @ w["out"] + w["bias"], states, kept_a, kept_b

    def gradients(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Negative log-likelihood per window and its gradient, for x and tags of shape (time, batch)."""
        scores, states, kept_a, kept_b = self._emissions(x)
        steps = self.weights["steps"] + self._barred()
        time, batch, n = scores.shape
        start = steps[0]  # what stands before a window counts as outside
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0] + start
        for t in range(1, time):
            alpha[t] = scores[t] + _log_sum(alpha[t - 1][:, :, None] + steps, 1)
        for t in range(time - 2, -1, -1):
            beta[t] = _log_sum(steps + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        d_scores = np.exp(alpha + beta - total[:, None])
        pairs = np.exp(
            alpha[:-1, :, :, None] + steps + (scores[1:] + beta[1:])[:, :, None, :] - total[:, None, None]
        ).sum(axis=(0, 1))
        pairs[0] += d_scores[0].sum(axis=0)
        before = np.concatenate([np.zeros((1, batch), tags.dtype), tags[:-1]])
        rows, columns = np.indices(tags.shape)
        gold = scores[rows, columns, tags].sum() + steps[before, tags].sum()
        d_scores[rows, columns, tags] -= 1
        np.subtract.at(pairs, (before, tags), 1)
        d_scores /= batch
        grads = {"steps": pairs / batch, "bias": d_scores.sum(axis=(0, 1))}
        grads["out"] = states.reshape(time * batch, -1).T @ d_scores.reshape(time * batch, -1)
        d_states = d_scores @ self.weights["out"].T
        hidden = d_states.shape[2] // 2
        _lstm_gradient(x, self.weights, "f", kept_a, d_states[:, :, :hidden], grads)
        _lstm_gradient(x[::-1], self.weights, "b", kept_b, d_states[::-1, :, hidden:], grads)
        return float((total.sum() - gold) / batch), grads

    def decode(self, x: np.ndarray) -> list[list[tuple[str, int, int, float]]]:
        """Per window (columns of x) the spans on its best tag path: kind, start, end, gain over leaving it untagged."""
        scores = self._emissions(x)[0]
        steps = self.weights["steps"] + self._barred()
        time, batch, _ = scores.shape
        best, back = scores[0] + steps[0], []
        for t in range(1, time):
            reach = best[:, :, None] + steps
            back.append(reach.argmax(axis=1))
            best = scores[t] + reach.max(axis=1)
        path = np.empty((time, batch), np.int64)
        path[-1] = best.argmax(axis=1)
        for t in range(time - 2, -1, -1):
            path[t] = back[t][np.arange(batch), path[t + 1]]
        found: list[list[tuple[str, int, int, float]]] = [[] for _ in range(batch)]
        for column in np.flatnonzero(path.any(axis=0)):
            tags = path[:, column]
            for start in np.flatnonzero(tags % 2 == 1):
                end = start + 1
                while end < time and tags[end] == tags[start] + 1:
                    end += 1
                gain = sum(scores[t, column, tags[t]] - scores[t, column, 0] for t in range(start, end))
                found[column].append((self.kinds[tags[start] // 2], int(start), int(end), float(gain)))
        return found


def train(
    examples: list[tuple[str, list[tuple[str, int, int]]]],
    kinds: tuple[str, ...],
    width: int = 72,
    rounds: int = 4,
    batch: int = 64,
    rate: float = 0.02,
    seed: int = 5,
) -> SpanTagger:
    """Fit a tagger to texts of up to ``width`` characters with their (kind, start, end) spans, by Adam steps."""
    tagger, rng = SpanTagger.untrained(kinds, seed=seed), np.random.default_rng(seed)
    x = np.stack([classes(text, width) for text, _ in examples])
    tags = np.zeros(x.shape, np.int64)
    for row, (_, spans) in enumerate(examples):
        for kind, start, end in spans:
            tags[row, start:end] = 2 + 2 * kinds.index(kind)
            tags[row, start] -= 1
    mean = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    square = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    total, done = rounds * -(-len(x) // batch), 0
    for _ in range(rounds):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            rows, done = order[at : at + batch], done + 1
            _, grads = tagger.gradients(x[rows].T, tags[rows].T)
            scale = min(1.0, 5.0 / (1e-9 + np.sqrt(sum(float((g**2).sum()) for g in grads.values()))))
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * scale * g
                square[k] = 0.99 * square[k] + 0.01 * (scale * g) ** 2
                step = mean[k] / (1 - 0.9**done) / (np.sqrt(square[k] / (1 - 0.99**done)) + 1e-6)
                tagger.weights[k] = (tagger.weights[k] - rate * (1 - done / (total + 1)) * step).astype(np.float32)
    return tagger
