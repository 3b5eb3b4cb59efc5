"""A small causal self-attention model over subword ids, trained and applied in numpy.

The model reads the tokens before a position through one masked attention layer and predicts
the class of the next token; a token's chance within its class comes from corpus counts.
The most frequent tokens have classes of their own, the others share a few.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import repeat

import numpy as np

WIDTH = 16
SYMBOLS = 1024
CLASSES = 64
OWN_CLASSES = 48

# Each window reads so many tokens and scores the last STRIDE of them.
WINDOW = 32
STRIDE = 16

# Where the weights of each symbol lie in one long row.
CELLS = np.arange(SYMBOLS * WIDTH).reshape(SYMBOLS, WIDTH)

TRAIN_STEPS = 400
BATCH = 256
LEARNING_RATE = 0.01
# For a model that is trained further.
LATE_RATE = 0.001
# Windows of a batch that are worked on together: what they need fits into a processor's cache.
SLOPES_TOGETHER = 64

# Sums of exp of powers up to this size, either sign, fit into 32-bit floats.
SAFE_POWER = 60


def windows_of(symbols: np.ndarray) -> np.ndarray:
    """Overlapping input windows that between them score each symbol of a text once.

    Row ``j`` holds the predecessors of symbols ``STRIDE * (j - 1)`` to ``STRIDE * (j + 1)``;
    zeros stand before the text and after its end.
    """
    blocks = -(-len(symbols) // STRIDE)
    padded = np.zeros(blocks * STRIDE + WINDOW - STRIDE + 1, dtype=symbols.dtype)
    padded[WINDOW - STRIDE + 1 :][: len(symbols)] = symbols[: len(padded) - (WINDOW - STRIDE + 1)]
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[:-1:STRIDE][:blocks]


def _level(x: np.ndarray, axis: int, mask: np.ndarray | None = None) -> np.ndarray:
    """``x`` in place, less some value for each line along ``axis`` if any is needed to keep its exp
    within the range of the type; ``mask`` is first added to the last places."""
    small = x.max(initial=0) < SAFE_POWER and x.min(initial=0) > -SAFE_POWER
    if mask is not None:
        x[:, -len(mask) :] += mask
    if not small:
        x -= x.max(axis=axis, keepdims=True)
    return x


def _times(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Every vector of a batch times the weights, in one large product."""
    return (x.reshape(-1, x.shape[-1]) @ weights).reshape(*x.shape[:-1], -1)


def _turned(x: np.ndarray) -> np.ndarray:
    """Each matrix of a batch transposed, in a new array, which multiplies faster than a view."""
    return np.ascontiguousarray(x.transpose(0, 2, 1))


class AttentionModel:
    """``counts`` has the number of times that each token id occurs in the training texts."""

    def __init__(self, counts: np.ndarray, seed: int = 5):
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(counts), dtype=np.int64)
        rank[order] = np.arange(len(counts))
        # Symbol 0 is no token; rare tokens share the last symbol.
        self.symbol = np.minimum(rank + 1, SYMBOLS - 1).astype(np.int32)
        shared = OWN_CLASSES + rank % (CLASSES - OWN_CLASSES)
        self.token_class = np.where(rank < OWN_CLASSES, rank, shared).astype(np.int32)
        smoothed = counts + 0.5
        in_class = np.bincount(self.token_class, weights=smoothed, minlength=CLASSES)
        self.within = np.log10(smoothed / in_class[self.token_class]).astype(np.float32)

        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = {
            "symbols": normal(SYMBOLS, WIDTH),
            "places": normal(WINDOW, WIDTH),
            "query": normal(WIDTH, WIDTH),
            "key": normal(WIDTH, WIDTH),
            "value": normal(WIDTH, WIDTH),
            "out": normal(WIDTH, CLASSES),
            "bias": np.log(in_class / in_class.sum() + 1e-9).astype(np.float32),
        }
        # Added to what a scored token (column) heeds of the last places (row), of which some follow it.
        self._future = np.tril(np.full((STRIDE, STRIDE), -1e9, dtype=np.float32), -1)

    def _sought(self) -> np.ndarray:
        """Query and key weights in one: a token's vector times these, times another's, is what it heeds of it."""
        return self.weights["query"] @ self.weights["key"].T * np.float32(WIDTH**-0.5)

    def _forward(self, windows: np.ndarray) -> tuple:
        """Every step towards the class scores, which have a row for each scored token.

        Only scored tokens are multiplied by weights: what they seek in the others, and the mean
        of what they found.  That equals keys and values of all tokens, of which there are twice as many.
        """
        w = self.weights
        x = np.take(w["symbols"], windows, axis=0)
        x += w["places"]
        late = np.ascontiguousarray(x[:, -STRIDE:])
        sought = _times(late, self._sought())
        heed = _level(x @ _turned(sought), 1, self._future)
        np.exp(heed, out=heed)
        total = (np.ones((1, WINDOW), dtype=heed.dtype) @ heed).reshape(-1, STRIDE, 1)
        found = heed.transpose(0, 2, 1) @ x
        found /= total
        hidden = _times(found, w["value"])
        hidden += late
        logits = hidden.reshape(-1, WIDTH) @ w["out"]
        logits += w["bias"]
        return x, late, sought, heed, total, found, hidden, logits

    def train(self, windows: np.ndarray, classes: np.ndarray, steps: int = TRAIN_STEPS, seed: int = 6) -> None:
        """Fit by Adam to input windows and the classes of the ``STRIDE`` tokens each scores.

        A class of -1 marks a place after the end of a text.
        """
        rng = np.random.default_rng(seed)
        picks = (rng.integers(0, len(windows), BATCH) for _ in range(steps if len(windows) else 0))
        rates = (LEARNING_RATE * (1 - step / (steps + 1)) for step in range(1, steps + 1))
        self._descend(((windows[pick], classes[pick]) for pick in picks), rates)

    def train_further(self, batches: Iterable[tuple[np.ndarray, np.ndarray]]) -> int:
        """Take one small step for each batch of windows and classes; returns the number of windows."""
        return self._descend(batches, repeat(LATE_RATE))

    def _descend(self, batches: Iterable[tuple[np.ndarray, np.ndarray]], rates: Iterable[float]) -> int:
        first = {name: np.zeros_like(w) for name, w in self.weights.items()}
        second = {name: np.zeros_like(w) for name, w in self.weights.items()}
        seen = 0
        for step, ((windows, classes), size) in enumerate(zip(batches, rates), 1):
            seen += len(windows)
            for name, slope in self._slopes(windows, classes).items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope**2
                scaled = (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] = (self.weights[name] - size * scaled).astype(np.float32)
        return seen

    def _slopes(self, windows: np.ndarray, classes: np.ndarray) -> dict[str, np.ndarray]:
        """Slope of the mean loss by each weight."""
        weight = np.float32(1 / max(1, np.count_nonzero(classes >= 0)))
        starts = range(0, len(windows), SLOPES_TOGETHER)
        parts = [self._summed_slopes(*(a[i : i + SLOPES_TOGETHER] for a in (windows, classes)), weight) for i in starts]
        return {name: sum(part[name] for part in parts) for name in self.weights}

    def _summed_slopes(self, windows: np.ndarray, classes: np.ndarray, weight: np.float32) -> dict[str, np.ndarray]:
        """Slopes of the sum of the losses times ``weight``."""
        w, scale = self.weights, np.float32(WIDTH**-0.5)
        x, late, sought, heed, total, found, hidden, logits = self._forward(windows)
        flat = lambda a: a.reshape(-1, a.shape[-1])
        goals = classes.ravel()
        real = np.flatnonzero(goals >= 0)
        # The error of a class score is its row here times the token's share.
        error = np.exp(_level(logits, 1), out=logits)
        sums = error @ np.ones(CLASSES, dtype=error.dtype)
        error[real, goals[real]] -= sums[real]
        share = (np.where(goals >= 0, weight, np.float32(0)) / sums)[:, None]
        d_hidden = (error @ np.ascontiguousarray(w["out"].T) * share).reshape(hidden.shape)
        d_found = _times(d_hidden, w["value"].T)
        by_total = d_found / total
        # What a token heeds adds up to one, so each slope by it counts less their mean, which is
        # taken off the sums over all places.
        mean = np.einsum("nij,nij->ni", d_found, found)[:, :, None]
        d_heed = x @ _turned(by_total)
        d_heed *= heed
        d_sought = d_heed.transpose(0, 2, 1) @ x
        d_sought -= mean * found
        d_x = d_heed @ sought
        d_x += heed @ (by_total - mean / total * sought)
        d_x[:, -STRIDE:] += d_hidden + _times(d_sought, np.ascontiguousarray(self._sought().T))
        d_both = flat(late).T @ flat(d_sought) * scale
        cells = np.take(CELLS, windows, axis=0)
        d_symbols = np.bincount(cells.ravel(), weights=d_x.ravel(), minlength=w["symbols"].size)
        return {
            "symbols": d_symbols.astype(np.float32).reshape(-1, WIDTH),
            "places": d_x.sum(axis=0),
            "query": d_both @ w["key"],
            "key": d_both.T @ w["query"],
            "value": flat(found).T @ flat(d_hidden),
            "out": (flat(hidden) * share).T @ error,
            "bias": share[:, 0] @ error,
        }

    def score(self, texts: list[np.ndarray], at_once: int = 128) -> np.ndarray:
        """log10 probability of each text, given as token ids; every token is scored once."""
        windows = np.concatenate([windows_of(self.symbol[ids]) for ids in texts])
        targets = np.full((len(windows), STRIDE), -1, dtype=np.int32)
        row, ends = 0, []
        for ids in texts:
            blocks = -(-len(ids) // STRIDE)
            targets[row : row + blocks].reshape(-1)[: len(ids)] = self.token_class[ids]
            row += blocks
            ends.append(row)
        found = []
        for start in range(0, len(windows), at_once):
            logits = _level(self._forward(windows[start : start + at_once])[-1], 1)
            goal = targets[start : start + at_once].reshape(-1)
            own = logits[np.arange(len(goal)), np.maximum(goal, 0)]
            sums = np.exp(logits, out=logits) @ np.ones(CLASSES, dtype=logits.dtype)
            chance = (own - np.log(sums)) * np.float32(1 / np.log(10))
            found.append(np.where(goal >= 0, chance, 0).reshape(-1, STRIDE).sum(axis=1, dtype=np.float64))
        sums = np.concatenate([[0], np.cumsum(np.concatenate(found))])
        by_text = np.diff(sums[[0, *ends]])
        return by_text + np.array([self.within[ids].sum(dtype=np.float64) for ids in texts])
