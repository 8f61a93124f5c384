"""A gated recurrent language model in numpy with a class-factored softmax."""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 32
WINDOW = 32
#: Rows whose class probabilities are worked out at a time, so that they stay in the processor's cache.
BLOCK = 1024
#: Updates that training takes at least; a small sample is read more often.
LEAST_STEPS = 300
#: Factors of the inputs of the two gates and of the new state.
_HALVES = np.array([0.5, 0.5, 1], np.float32)[:, None, None]


class Adam:
    """Updates parameters in place by clipped gradients, with a rate that falls over the given steps."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float, steps: int):
        self.parameters, self.rate, self.steps, self.taken = parameters, rate, steps, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in parameters.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.taken += 1
        rate = self.rate * (1 - 0.9 * self.taken / self.steps)
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
        for k, g in grads.items():
            g = g * min(1.0, 1.0 / (norm + 1e-9))
            first, second = self.moments[k]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            self.parameters[k] -= rate * (first / (1 - 0.9**self.taken)) / (np.sqrt(second / (1 - 0.99**self.taken)) + 1e-8)


def lanes(lengths: np.ndarray, most: int) -> list[list[int]]:
    """Deals sequences to at most ``most`` lanes of about equal length, so that all lanes advance together."""
    count = int(np.clip(lengths.sum() // max(1, lengths.max()), 1, most))
    filled = [(0, i) for i in range(count)]
    out: list[list[int]] = [[] for _ in range(count)]
    for k in np.argsort(-lengths, kind="stable"):
        length, lane = heapq.heappop(filled)
        out[lane].append(int(k))
        heapq.heappush(filled, (length + int(lengths[k]), lane))
    return out


def _rows(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """``values[chosen]`` for a mask of all axes but the last; several times faster on short rows."""
    return values.reshape(-1, values.shape[-1]).take(np.flatnonzero(chosen), axis=0)


def _log_softmax(states: np.ndarray, weights: np.ndarray, chosen: np.ndarray, slopes: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of the ``chosen`` columns of ``states @ weights``; with ``slopes``, also probabilities less the choice."""
    rows, values = np.arange(len(states)), states @ weights
    # no state exceeds 1, so small weights cannot overflow and need no shift
    if not np.abs(weights).sum(axis=0).max() < 60:
        values -= values.max(axis=1, keepdims=True)
    picked = values[rows, chosen]
    np.exp(values, out=values)
    total = values @ np.ones(values.shape[1], np.float32)  # faster than a sum along short rows
    if slopes:
        values *= (1 / total)[:, None]
        values[rows, chosen] -= 1
    return picked - np.log(total), values


class RecurrentModel:
    """Predicts the next output id from all before it.

    Ids are 0 (end of text), words by falling frequency, then groups.  Words
    are dealt to classes of ``class_size``; the softmax first picks a class or a
    group, then a word within the class.  Every text starts from an empty state.
    """

    def __init__(self, words: int, groups: int, class_size: int = 48, hidden: int = HIDDEN, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.class_size, self.hidden = class_size, hidden
        self.classes = -(-words // class_size)
        self.words, self.outputs = words, words + groups
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.p = {
            "input": draw(self.outputs, 3 * hidden),
            "state": draw(hidden, 3 * hidden),
            "class": draw(hidden + 1, self.classes + groups),
            "word": draw(self.classes, class_size, hidden + 1),
        }
        # places in the last class that no word fills never win
        spare = self.classes * class_size - words
        if spare:
            self.p["word"][-1, -spare:] = 0
            self.p["word"][-1, -spare:, -1] = -30

    def _class_of(self, ids: np.ndarray) -> np.ndarray:
        return np.where(ids < self.words, ids // self.class_size, ids - self.words + self.classes)

    def _run(self, inputs: np.ndarray, h: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hidden states after each row of ``inputs`` (steps x lanes), and the last one."""
        size = self.hidden
        # gate by gate, so that each one is contiguous; a sigmoid is a tanh of half its input
        table, state = (np.multiply(self.p[k].reshape(-1, 3, size).transpose(1, 0, 2), _HALVES, order="C") for k in ("input", "state"))
        out = np.empty((*inputs.shape, size + 1), np.float32)
        out[..., size] = 1
        for t, ids in enumerate(inputs):
            if not ids.all():  # a text begins
                h = h * (ids != 0)[:, None]
            x, u = table.take(ids, axis=1), np.matmul(h, state)
            gates = np.tanh(x[:2] + u[:2])
            gates *= 0.5
            gates += 0.5
            z, r = gates
            new = np.tanh(x[2] + r * u[2])
            if keep is not None:
                keep.append((h, z, r, new, u[2]))
            h = new + z * (h - new)
            out[t, :, :size] = h
        return out, h

    def _log_probabilities(self, hidden: np.ndarray, targets: np.ndarray, grads: dict | None = None) -> np.ndarray:
        """Natural log probabilities of ``targets``; with ``grads``, adds gradients there, also for ``hidden``."""
        # targets of one class stand together, so that each class works on a slice
        order = np.argsort(self._class_of(targets).astype(np.int16), kind="stable")
        hidden, targets = hidden.take(order, axis=0), targets[order]
        classes = self._class_of(targets)
        out = np.empty(len(targets), np.float32)
        if grads is not None:
            grads["hidden"] = np.empty_like(hidden)
        for start in range(0, len(targets), BLOCK):
            part = slice(start, start + BLOCK)
            states, own = hidden[part], classes[part]
            out[part], rest = _log_softmax(states, self.p["class"], own, grads is not None)
            if grads is not None:
                grads["class"] += states.T @ rest
                grads["hidden"][part] = rest @ self.p["class"].T
        bounds = np.searchsorted(classes, np.arange(self.classes + 1))
        for c in range(self.classes):
            own = slice(bounds[c], bounds[c + 1])
            states = hidden[own]
            if len(states):
                logs, rest = _log_softmax(states, self.p["word"][c].T, targets[own] - c * self.class_size, grads is not None)
                out[own] += logs
                if grads is not None:
                    grads["word"][c] += rest.T @ states
                    grads["hidden"][own] += rest @ self.p["word"][c]
        before = np.empty_like(order)
        before[order] = np.arange(len(order))
        if grads is not None:
            grads["hidden"] = grads["hidden"].take(before, axis=0)
        return out[before]

    def _stream(self, sequences: list[np.ndarray], most_lanes: int):
        """Inputs, targets and sequence numbers (steps x lanes); -1 pads the ends of lanes, and ``~id`` is read but not predicted."""
        dealt = lanes(np.array([len(s) for s in sequences]), most_lanes)
        steps = max(sum(len(sequences[k]) for k in lane) for lane in dealt)
        targets, numbers = np.full((2, steps, len(dealt)), -1, np.int32)
        for i, lane in enumerate(dealt):
            joined = np.concatenate([sequences[k] for k in lane])
            targets[: len(joined), i] = joined
            numbers[: len(joined), i] = np.repeat(lane, [len(sequences[k]) for k in lane])
        inputs = np.vstack([np.zeros((1, len(dealt)), np.int32), np.where(targets < 0, ~targets, targets)[:-1]])
        inputs[1:][numbers[1:] != numbers[:-1]] = 0
        return inputs, targets, numbers

    def score(self, sequences: list[np.ndarray], most_lanes: int = 256) -> np.ndarray:
        """Natural log probability of each sequence of ids; each ends with id 0.

        Works window by window and carries the state from one to the next, so
        a text of any length is scored whole.
        """
        out = np.zeros(len(sequences))
        if not sequences:
            return out
        inputs, targets, numbers = self._stream(sequences, most_lanes)
        h = np.zeros((inputs.shape[1], self.hidden), np.float32)
        steps = 4 * WINDOW
        for t in range(0, len(inputs), steps):
            hidden, h = self._run(inputs[t : t + steps], h)
            real = targets[t : t + steps] >= 0
            logs = self._log_probabilities(_rows(hidden, real), targets[t : t + steps][real])
            out += np.bincount(numbers[t : t + steps][real], weights=logs, minlength=len(out))
        return out

    def fit(self, sequences: list[np.ndarray], epochs: int = 2, most_lanes: int = 48, rate: float = 4e-3, least_steps: int = LEAST_STEPS) -> None:
        """Truncated backpropagation through time: gradients stop at the start of a window, the state does not.

        A sequence may be a later part of a text: it then begins with ``~id`` of the word before it.
        """
        inputs, targets, _ = self._stream(sequences, most_lanes)
        windows = -(-len(inputs) // WINDOW)
        epochs = max(epochs, -(-least_steps // windows))
        adam = Adam(self.p, rate, epochs * windows)
        for _ in range(epochs):
            h = np.zeros((inputs.shape[1], self.hidden), np.float32)
            for t in range(0, len(inputs), WINDOW):
                grads = {k: np.zeros_like(v) for k, v in self.p.items()}
                h = self._learn(inputs[t : t + WINDOW], targets[t : t + WINDOW], h, grads)
                adam.step(grads)

    def _learn(self, inputs: np.ndarray, targets: np.ndarray, h: np.ndarray, grads: dict) -> np.ndarray:
        size, kept = self.hidden, []
        hidden, last = self._run(inputs, h, kept)
        real = targets >= 0
        if not real.any():
            return last
        self._log_probabilities(_rows(hidden, real), targets[real], grads)
        above = np.zeros((*targets.shape, size), np.float32)
        above[real] = grads.pop("hidden")[:, :size] / real.sum()
        for k in ("class", "word"):
            grads[k] /= real.sum()
        carried = np.zeros_like(h)
        back = np.ascontiguousarray(self.p["state"].reshape(size, 3, size).transpose(1, 2, 0))
        to_new, to_state = np.empty((*targets.shape, size), np.float32), np.empty((3, *targets.shape, size), np.float32)
        for t in range(len(inputs) - 1, -1, -1):
            before, z, r, new, u = kept[t]
            d, rest = above[t] + carried, 1 - z
            d_new = np.multiply(d * rest, 1 - new * new, out=to_new[t])
            np.multiply(d * (before - new), z * rest, out=to_state[0, t])
            through = np.multiply(d_new, r, out=to_state[2, t])
            np.multiply(through * u, 1 - r, out=to_state[1, t])
            carried = d * z
            for part in np.matmul(to_state[:, t], back):
                carried += part
            if not inputs[t].all():
                carried *= (inputs[t] != 0)[:, None]
        before = np.concatenate([k[0] for k in kept]).T
        grads["state"] += np.hstack([before @ part.reshape(-1, size) for part in to_state])
        order = np.argsort(inputs.ravel().astype(np.int16), kind="stable")
        ids, starts = np.unique(inputs.ravel()[order], return_index=True)
        grads["input"][ids] += np.hstack([np.add.reduceat(part.reshape(-1, size).take(order, axis=0), starts) for part in (*to_state[:2], to_new)])
        return last
