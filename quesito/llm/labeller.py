"""A bidirectional LSTM that labels every element of a sequence with yes or no, in numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WIDTH = 24
TOGETHER = 1 << 14


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(0.5 * x) * 0.5 + 0.5


def _forward(x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """States ``[step, lane]`` for gate inputs ``x``, and what the way back needs."""
    h = c = np.zeros((x.shape[1], WIDTH), x.dtype)
    states, kept = np.empty((*x.shape[:2], WIDTH), x.dtype), []
    for t, step in enumerate(x):
        z = step + h @ weights
        gates = _sigmoid(z[:, : 3 * WIDTH])
        take, forget, show = gates[:, :WIDTH], gates[:, WIDTH : 2 * WIDTH], gates[:, 2 * WIDTH :]
        new = np.tanh(z[:, 3 * WIDTH :])
        before, c = c, forget * c + take * new
        kept.append((h, before, take, forget, show, new, np.tanh(c)))
        h = states[t] = show * kept[-1][-1]
    return states, kept


def _backward(d_states: np.ndarray, kept: list, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and of ``weights``."""
    d_x, d_weights = np.empty((*d_states.shape[:2], 4 * WIDTH), d_states.dtype), np.zeros_like(weights)
    d_h = d_c = np.zeros_like(d_states[0])
    for t in range(len(kept) - 1, -1, -1):
        h, before, take, forget, show, new, shown = kept[t]
        d = d_states[t] + d_h
        d_c = d_c + d * show * (1 - shown**2)
        d_x[t] = np.concatenate([d_c * new * take * (1 - take), d_c * before * forget * (1 - forget), d * shown * show * (1 - show),
                                 d_c * take * (1 - new**2)], axis=1)
        d_weights += h.T @ d_x[t]
        d_h, d_c = d_x[t] @ weights.T, d_c * forget
    return d_x, d_weights


class Labeller:
    """Reads sequences of vectors in both directions and gives each element a chance of yes."""

    def __init__(self, inputs: int, seed: int = 11) -> None:
        random = np.random.default_rng(seed)
        scaled = lambda a, b, s: (random.standard_normal((a, b)) * s).astype(np.float32)
        self.p = {"there": scaled(inputs, 4 * WIDTH, 0.1), "back": scaled(inputs, 4 * WIDTH, 0.1), "there_bias": np.zeros(4 * WIDTH, np.float32),
                  "back_bias": np.zeros(4 * WIDTH, np.float32), "there_state": scaled(WIDTH, 4 * WIDTH, 0.15), "back_state": scaled(WIDTH, 4 * WIDTH, 0.15),
                  "out": scaled(2 * WIDTH, 1, 0.2), "out_bias": np.zeros(1, np.float32)}

    @staticmethod
    def _padded(sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sequences side by side as ``[step, lane]``, which places are filled, and the order that turns each round."""
        lengths = np.array([len(s) for s in sequences])
        steps = np.arange(lengths.max())[:, None]
        x = np.zeros((len(steps), len(sequences), sequences[0].shape[1]), np.float32)
        for i, s in enumerate(sequences):
            x[: len(s), i] = s
        return x, steps < lengths, np.where(steps < lengths, lengths - 1 - steps, steps)

    def _run(self, x: np.ndarray, turned: np.ndarray):
        p, lanes = self.p, np.arange(x.shape[1])
        there, kept = _forward(x @ p["there"] + p["there_bias"], p["there_state"])
        back, kept_back = _forward((x @ p["back"] + p["back_bias"])[turned, lanes], p["back_state"])
        both = np.concatenate([there, back[turned, lanes]], axis=2)
        return _sigmoid((both @ p["out"])[..., 0] + p["out_bias"]), both, kept, kept_back

    def chances(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Chance of yes for every element; sequences of like length run together."""
        out: list[np.ndarray] = [np.zeros(0, np.float32)] * len(sequences)
        order = [i for i in np.argsort([len(s) for s in sequences], kind="stable") if len(sequences[i])]
        while order:
            lanes = max(1, min(len(order), TOGETHER // len(sequences[order[-1]])))
            group, order = order[-lanes:], order[:-lanes]
            x, _, turned = self._padded([sequences[i] for i in group])
            found = self._run(x, turned)[0]
            for lane, i in enumerate(group):
                out[i] = found[: len(sequences[i]), lane]
        return out

    def gradients(self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray]) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss per element and its gradients."""
        x, filled, turned = self._padded(sequences)
        wanted = self._padded([y[:, None] for y in labels])[0][..., 0]
        p, lanes = self.p, np.arange(x.shape[1])
        chance, both, kept, kept_back = self._run(x, turned)
        n = filled.sum()
        loss = -(np.log(np.where(wanted > 0, chance, 1 - chance) + 1e-9) * filled).sum() / n
        d = ((chance - wanted) * filled / n).astype(x.dtype)
        g = {"out": (both * d[..., None]).sum(axis=(0, 1))[:, None], "out_bias": d.sum(keepdims=True)[0]}
        d_both = d[..., None] * p["out"][:, 0]
        flat = x.reshape(-1, x.shape[2])
        d_x, g["there_state"] = _backward(d_both[..., :WIDTH], kept, p["there_state"])
        g["there"], g["there_bias"] = flat.T @ d_x.reshape(-1, 4 * WIDTH), d_x.sum(axis=(0, 1))
        d_x, g["back_state"] = _backward(d_both[..., WIDTH:][turned, lanes], kept_back, p["back_state"])
        d_x = d_x[turned, lanes]
        g["back"], g["back_bias"] = flat.T @ d_x.reshape(-1, 4 * WIDTH), d_x.sum(axis=(0, 1))
        return float(loss), g

    def fit(self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray], *, rounds: int = 6, lanes: int = 32,
            rate: float = 0.01, seed: int = 3) -> list[float]:
        """Learn by backpropagation through whole sequences; returns the mean loss of each round."""
        random = np.random.default_rng(seed)
        there = [i for i, s in enumerate(sequences) if len(s)]
        mean, spread = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        losses, n = [], 0
        updates = rounds * -(-len(there) // lanes)
        for _ in range(rounds):
            total = []
            mixed = random.permutation(there)
            for at in range(0, len(mixed), lanes):
                part = mixed[at : at + lanes]
                loss, gradients = self.gradients([sequences[i] for i in part], [labels[i] for i in part])
                total.append(loss)
                n += 1
                pace = rate * (1 - n / (updates + 1)) * np.sqrt(1 - 0.99**n) / (1 - 0.9**n)
                for k, g in gradients.items():
                    mean[k] += 0.1 * (g - mean[k])
                    spread[k] += 0.01 * (g * g - spread[k])
                    self.p[k] -= (pace * mean[k] / (np.sqrt(spread[k]) + 1e-7)).astype(self.p[k].dtype)
            losses.append(float(np.mean(total)) if total else 0.0)
        return losses
