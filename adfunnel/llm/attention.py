"""A small causal self-attention model in numpy.

The model predicts the class of the next symbol.  Its output is added to the log chances that plain successor counts
give, so before training it equals them and training can only add what a longer context tells.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 16  # symbols scored per window; a window also sees as many before them
LATER = np.triu(np.full((BLOCK, 2 * BLOCK), -1e9, np.float32), BLOCK + 1)  # hides what comes after a place
MOST_EXPONENT = 60  # keeps sums of exponentials within 32-bit floats


def windows(sequences: list[np.ndarray], start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows that score each symbol once: inputs, targets, whether a target counts, its sequence."""
    inputs, targets, owner = [], [], []
    for number, symbols in enumerate(sequences):
        n = -(-len(symbols) // BLOCK) * BLOCK
        before, after = np.full(BLOCK + n, start, np.int32), np.zeros(BLOCK + n, np.int32)
        before[BLOCK + 1:BLOCK + len(symbols)] = symbols[:-1]
        after[BLOCK:BLOCK + len(symbols)] = symbols
        whose = np.full(BLOCK + n, -1, np.int32)
        whose[BLOCK:BLOCK + len(symbols)] = number
        inputs.append(before)
        targets.append(after)
        owner.append(whose)
    inputs, targets, owner = (np.concatenate(x).reshape(-1, BLOCK) for x in (inputs, targets, owner))
    used = np.flatnonzero(owner[:, 0] >= 0)
    return np.concatenate([inputs[used - 1], inputs[used]], 1), targets[used], owner[used] >= 0, owner[used]


def _outer(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum over all places of the outer products of two vectors each."""
    return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])


@dataclass
class Attention:
    """The embedding is given; all other weights are learned."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def new(symbols: int, classes: int, width: int = 16, hidden: int = 32, seed: int = 7) -> Attention:
        random = np.random.default_rng(seed)
        shapes = {"embedding": (symbols, width), "position": (2 * BLOCK, width), "query": (width, width), "key": (width, width),
                  "value": (width, width), "mix": (width, width), "up": (width, hidden), "shift": (1, hidden)}
        weights = {name: random.normal(0, shape[-2] ** -0.5 if name not in ("embedding", "position", "shift") else 0.3, shape)
                   .astype(np.float32) for name, shape in shapes.items()}
        return Attention(weights | {"out": np.zeros((hidden, classes), np.float32)})

    def _forward(self, x: np.ndarray) -> tuple:
        """What the gradients need, and last what the context adds to the log chances at the last ``BLOCK`` places.

        Neighbouring weight matrices are multiplied first, and bounded exponents need no shift by their greatest.
        """
        w = self.weights
        width = w["query"].shape[0]
        h = w["embedding"].take(x, 0)
        h += w["position"]
        last = h[:, BLOCK:].reshape(-1, width)
        asked = last @ (w["query"] @ w["key"].T * np.float32(width ** -0.5))
        s = asked.reshape(-1, BLOCK, width) @ np.ascontiguousarray(h.transpose(0, 2, 1))
        np.clip(s, -MOST_EXPONENT, MOST_EXPONENT, out=s)
        s += LATER
        np.exp(s, out=s)
        s /= (s.reshape(-1, 2 * BLOCK) @ np.ones(2 * BLOCK, np.float32)).reshape(-1, BLOCK, 1)
        seen = (s @ h).reshape(-1, width)
        mixed = last + seen @ (w["value"] @ w["mix"])
        f = mixed @ w["up"]
        f += w["shift"]
        logits = np.maximum(f, 0, out=f) @ w["out"]
        np.clip(logits, -MOST_EXPONENT, MOST_EXPONENT, out=logits)
        return h, last, asked, s, seen, mixed, f, logits.reshape(len(x), BLOCK, -1)

    @staticmethod
    def _shares(x: np.ndarray, logits: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each place, numbers in proportion to the chances of the classes, and their sum.  Changes ``logits``."""
        shares = logits.reshape(-1, logits.shape[-1])
        shares += prior.take(x[:, BLOCK:].ravel(), 0)
        np.exp(shares, out=shares)
        return shares, shares @ np.ones(shares.shape[1], np.float32)

    def log_chances(self, x: np.ndarray, classes: np.ndarray, prior: np.ndarray) -> np.ndarray:
        """Natural log chance of the given classes at the last ``BLOCK`` places of the windows ``x``.

        ``prior`` has the log chance of each class after each symbol.
        """
        logits = self._forward(x)[-1]
        chosen = np.take_along_axis(logits, classes[..., None], -1)[..., 0] + prior[x[:, BLOCK:], classes]
        return chosen - np.log(self._shares(x, logits, prior)[1]).reshape(classes.shape)

    def _gradients(self, x: np.ndarray, y: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        h, last, asked, s, seen, mixed, f, logits = self._forward(x)
        d, total = self._shares(x, logits, prior)
        weight = counts.ravel().astype(np.float32) / np.float32(max(1, counts.sum()))
        d *= (weight / total)[:, None]
        d[np.arange(len(d)), y.ravel()] -= weight
        scale = np.float32(w["query"].shape[0] ** -0.5)

        df = d @ w["out"].T
        df *= f > 0
        dm = df @ w["up"].T
        dseen = dm @ (w["value"] @ w["mix"]).T
        ds = dseen.reshape(-1, BLOCK, h.shape[-1]) @ np.ascontiguousarray(h.transpose(0, 2, 1))
        ds -= (dseen * seen).sum(-1).reshape(-1, BLOCK, 1)
        ds *= s
        dasked = (ds @ h).reshape(dm.shape)
        values, queries = _outer(seen, dm), _outer(last, dasked) * scale
        position = _outer(ds, asked) + _outer(s, dseen)
        position[BLOCK:] += (dm + dasked @ (w["key"] @ w["query"].T * scale)).reshape(-1, BLOCK, h.shape[-1]).sum(0)
        return {"out": _outer(f, d), "up": _outer(mixed, df), "shift": df.sum(0)[None], "mix": w["value"].T @ values,
                "value": values @ w["mix"].T, "query": queries @ w["key"], "key": queries.T @ w["query"], "position": position}


class Adam:
    """Steps along the gradients of a model, at a rate that falls with their number."""

    def __init__(self, model: Attention, rate: float = 0.003, halved_after: int = 1000):
        self.model, self.rate, self.halved_after, self.step = model, rate, halved_after, 0
        self.first = {name: np.zeros_like(value) for name, value in model.weights.items() if name != "embedding"}
        self.second = {name: np.zeros_like(value) for name, value in self.first.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> None:
        """One step; ``y`` are classes, ``counts`` tells which of them are scored."""
        self.step += 1
        rate = self.rate / (1 + self.step / self.halved_after)
        for name, g in self.model._gradients(x, y, counts, prior).items():
            self.first[name] += 0.1 * (g - self.first[name])
            self.second[name] += 0.01 * (g * g - self.second[name])
            change = (self.first[name] / (1 - 0.9 ** self.step)) / (np.sqrt(self.second[name] / (1 - 0.99 ** self.step)) + 1e-8)
            self.model.weights[name] = self.model.weights[name] - np.float32(rate) * change
