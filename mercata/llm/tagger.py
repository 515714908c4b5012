"""A character tagger: bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Tagger:
    """Tags each character of windows of equal length.

    ``inputs`` holds what each symbol adds to the gates, ``recurrent`` what the
    last state adds (for the forward and the backward reading), ``output`` and
    ``bias`` turn both states into tag scores, ``moves`` scores each tag behind
    each other.
    """

    def __init__(self, symbols: int, tags: int, hidden: int = 32, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.15).astype(np.float32)
        self.hidden = hidden
        self.weights = {
            "inputs": draw(2, symbols, 4 * hidden), "recurrent": draw(2, hidden, 4 * hidden),
            "output": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "moves": draw(tags, tags),
        }
        self.weights["inputs"][:, :, hidden:2 * hidden] += 1  # remember at first

    def _read(self, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States of both readings for each character: ``(length, windows, 2 * hidden)``."""
        count, length = windows.shape
        h = self.hidden
        both = np.stack((windows.T, windows.T[::-1]), axis=1)
        state = np.zeros((2, count, h), np.float32)
        cell = np.zeros_like(state)
        states = np.empty((length, 2, count, h), np.float32)
        sides = np.arange(2)[:, None]
        for t in range(length):
            gates = self.weights["inputs"][sides, both[t]] + state @ self.weights["recurrent"]
            open_, new = _sigmoid(gates[:, :, :3 * h]), np.tanh(gates[:, :, 3 * h:])
            before, old = state, cell
            cell = open_[:, :, h:2 * h] * cell + open_[:, :, :h] * new
            squashed = np.tanh(cell)
            state = states[t] = open_[:, :, 2 * h:] * squashed
            if trace is not None:
                trace.append((open_, new, before, old, squashed))
        return np.concatenate((states[:, 0], states[::-1, 1]), axis=2)

    def tag(self, windows: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        scores = self._read(windows) @ self.weights["output"] + self.weights["bias"]
        best, back = scores[0], []
        for step in scores[1:]:
            through = best[:, :, None] + self.weights["moves"]
            back.append(through.argmax(axis=1))
            best = through.max(axis=1) + step
        tags = [best.argmax(axis=1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(windows)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of ``tags``."""
        w, h = self.weights, self.hidden
        count, length = windows.shape
        trace: list = []
        states = self._read(windows, trace)
        scores = states @ w["output"] + w["bias"]
        likely, moves = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(w["moves"])
        ahead, sums = np.empty_like(likely), np.empty((length, count, 1), np.float32)
        for t in range(length):
            step = likely[t] if t == 0 else (ahead[t - 1] @ moves) * likely[t]
            sums[t] = step.sum(axis=1, keepdims=True)
            ahead[t] = step / sums[t]
        behind = np.ones_like(likely)
        d_moves = np.zeros_like(moves)
        for t in range(length - 1, 0, -1):
            rest = likely[t] * behind[t] / sums[t]
            behind[t - 1] = rest @ moves.T
            d_moves += (ahead[t - 1].T @ rest) * moves
        np.add.at(d_moves, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), -1)
        d_scores = ahead * behind
        d_scores[np.arange(length)[:, None], np.arange(count), tags.T] -= 1
        flat = d_scores.reshape(-1, d_scores.shape[2])
        d_states = d_scores @ w["output"].T
        d_sides = np.stack((d_states[:, :, :h], d_states[::-1, :, h:]), axis=1)
        d_gates = np.empty((length, 2, count, 4 * h), np.float32)
        d_recurrent = np.zeros_like(w["recurrent"])
        d_state = np.zeros((2, count, h), np.float32)
        d_cell = np.zeros_like(d_state)
        for t in range(length - 1, -1, -1):
            open_, new, before, old, squashed = trace[t]
            d_state = d_state + d_sides[t]
            take, keep, show = open_[:, :, :h], open_[:, :, h:2 * h], open_[:, :, 2 * h:]
            d_cell = d_cell + d_state * show * (1 - squashed**2)
            d_open = np.concatenate((d_cell * new, d_cell * old, d_state * squashed), axis=2) * open_ * (1 - open_)
            d_gates[t] = np.concatenate((d_open, d_cell * take * (1 - new**2)), axis=2)
            d_recurrent += before.transpose(0, 2, 1) @ d_gates[t]
            d_state = d_gates[t] @ w["recurrent"].transpose(0, 2, 1)
            d_cell = d_cell * keep
        d_inputs = np.empty_like(w["inputs"])
        for side, order in enumerate((windows.T, windows.T[::-1])):
            which = np.eye(w["inputs"].shape[1], dtype=np.float32)[order.ravel()]
            d_inputs[side] = which.T @ d_gates[:, side].reshape(-1, 4 * h)
        found = {"inputs": d_inputs, "recurrent": d_recurrent, "output": states.reshape(-1, 2 * h).T @ flat, "bias": flat.sum(axis=0), "moves": d_moves}
        return {k: v / count for k, v in found.items()}

    def fit(self, windows: np.ndarray, tags: np.ndarray, epochs: int = 15, batch: int = 64, rate: float = 0.02, seed: int = 7) -> Tagger:
        """Adam on shuffled batches, its rate falling to nothing; equal inputs give equal weights."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps, step = epochs * -(-len(windows) // batch), 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for start in range(0, len(order), batch):
                part = order[start:start + batch]
                found = self.gradients(windows[part], tags[part])
                size = np.sqrt(sum(float((g**2).sum()) for g in found.values()))
                step += 1
                for k, g in found.items():
                    g = g * min(1.0, 5.0 / (size + 1e-9))
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g**2 - square[k])
                    pace = rate * (1 - (step - 1) / steps)
                    self.weights[k] -= (pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self
