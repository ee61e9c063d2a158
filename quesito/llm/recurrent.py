"""A small gated recurrent network over word classes, in numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WIDTH = 24
TINY = np.finfo(np.float32).tiny
#: Texts that are scored together, words whose chances are then worked out at once, and weights that are updated at once.
TOGETHER = 1024
AT_ONCE = 1 << 14
IN_CACHE = 1 << 12


def word_classes(counts: np.ndarray, classes: int) -> np.ndarray:
    """Borders of classes of neighbouring words, each with about the same sum of square-rooted counts."""
    mass = np.sqrt(counts + 1.0).cumsum()
    borders = np.searchsorted(mass, mass[-1] * np.arange(1, classes) / classes)
    return np.unique(np.concatenate([[0], borders, [len(counts)]]))


def _row_sums(ids: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of ``rows`` per id, as an array of ``size`` rows."""
    width = rows.shape[1]
    places = ids[:, None] * np.int64(width) + np.arange(width)
    return np.bincount(places.ravel(), rows.ravel(), size * width).astype(np.float32).reshape(size, width)


class Network:
    """Next-word chances as class chance times chance within the class.

    Words are numbers in order of falling count.  Word 0 ends a text, and the
    state is zero when a text begins.
    """

    def __init__(self, counts: np.ndarray, classes: int = 64, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.borders = word_classes(counts, classes)
        self.class_of = np.repeat(np.arange(len(self.borders) - 1), np.diff(self.borders)).astype(np.int16)
        share = (counts + 0.5) / (counts + 0.5).sum()
        normal = lambda *shape: (random.standard_normal(shape) / np.sqrt(WIDTH)).astype(np.float32)
        self.p = {
            "embed": normal(len(counts), WIDTH), "input": normal(WIDTH, 3 * WIDTH), "state": normal(WIDTH, 3 * WIDTH),
            "bias": np.zeros(3 * WIDTH, np.float32),
            "class": 0.1 * normal(WIDTH, len(self.borders) - 1),
            "class_bias": np.log(np.add.reduceat(share, self.borders[:-1])).astype(np.float32),
            "word": 0.1 * normal(len(counts), WIDTH), "word_bias": np.log(share).astype(np.float32),
        }
        self.p["bias"][:WIDTH] = 1.0  # begin by keeping most of the state

    def _into_gates(self) -> tuple[np.ndarray, np.ndarray]:
        """Weights from a word (and its bias) and from the state, with a row for each unit of each gate.

        Those of the first two gates are halved, as their sigmoid is worked out by a tanh.
        """
        half = np.repeat(np.array([0.5, 0.5, 1], np.float32), WIDTH)[:, None]
        return half * np.vstack([self.p["input"], self.p["bias"]]).T, half * self.p["state"].T

    @staticmethod
    def _gates(x: np.ndarray, u: np.ndarray, h: np.ndarray):
        """The state after ``h`` and its gates, with a row for each unit; ``x`` comes from the words, ``u`` from ``h``."""
        gates = x[: 2 * WIDTH] + u[: 2 * WIDTH]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        keep, reset, u = gates[:WIDTH], gates[WIDTH:], u[2 * WIDTH :]
        fresh = reset * u
        fresh += x[2 * WIDTH :]
        np.tanh(fresh, out=fresh)
        after = h - fresh
        after *= keep
        after += fresh
        return after, keep, reset, fresh, u

    def _by_class(self, targets: np.ndarray):
        """An order that puts targets of one class together, and for each class its places there and its words."""
        group = self.class_of[targets]
        ends = np.bincount(group, minlength=len(self.borders) - 1).cumsum().tolist()
        parts = [(slice(a, b), slice(self.borders[c], self.borders[c + 1])) for c, (a, b) in enumerate(zip([0, *ends], ends, strict=False)) if b > a]
        return np.argsort(group, kind="stable"), parts

    def _outward(self) -> tuple[np.ndarray, np.ndarray]:
        """Weights of the classes and of the words, with a column for each and the biases last."""
        return np.vstack([self.p["class"], self.p["class_bias"]]), np.vstack([self.p["word"].T, self.p["word_bias"]])

    @staticmethod
    def _chances(states: np.ndarray, blocks: list[tuple[slice, np.ndarray]], at: np.ndarray):
        """Log chance of choice ``at`` after each state.

        Each block is a run of ``states`` and the weights of the choices that
        these have.  Also returns the choices' shares end to end and by block,
        the total for each state, and where ``at`` lies among the shares.
        """
        rows, choices = zip(*((rows.stop - rows.start, weights.shape[1]) for rows, weights in blocks), strict=True)
        widths = np.repeat(choices, rows)
        ends = widths.cumsum()
        places = ends - widths + at
        shares, parts, start = np.empty(ends[-1], states.dtype), [], 0
        for n, k, (these, weights) in zip(rows, choices, blocks, strict=True):
            parts.append(np.matmul(states[these], weights, out=shares[start : start + n * k].reshape(n, k)))
            start += n * k
        top = shares.max()
        if abs(top) > 40:  # else float32 holds the shares as they are
            shares -= top
        hit = shares[places]
        np.exp(shares, out=shares)
        ones = np.ones(max(choices), states.dtype)
        total = np.maximum(np.concatenate([part @ ones[:k] for part, k in zip(parts, choices, strict=True)]), TINY)
        return hit - np.log(total), shares, parts, total, places

    @classmethod
    def _learn_choice(cls, states: np.ndarray, blocks: list[tuple[slice, np.ndarray]], at: np.ndarray):
        """Loss of choosing ``at`` after each state, and its gradients by the weights of each block and by ``states``."""
        found, shares, parts, total, places = cls._chances(states, blocks, at)
        shares[places] -= total
        scale = (1 / total)[:, None]  # turns shares into chances; the states are narrower than the choices
        scaled, back, by_block = states * scale, np.empty_like(states), []
        for (rows, weights), part in zip(blocks, parts, strict=True):
            by_block.append(scaled[rows].T @ part)
            np.matmul(part, weights.T, out=back[rows])
        back *= scale
        return -found.sum(), by_block, back

    def log_chances(self, h: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log of the chance of each target after state ``h``, whose last column is one."""
        classes, words = self._outward()
        order, parts = self._by_class(targets)
        h, targets = h.take(order, axis=0), targets[order]
        group = self.class_of[targets]
        found = self._chances(h, [(rows, words[:, part]) for rows, part in parts], targets - self.borders[group])[0]
        out = np.empty_like(found)
        out[order] = found + self._chances(h, [(slice(0, len(h)), classes)], group)[0]
        return out

    def score(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Natural log of the chance of each text, its end included."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        out = np.zeros(len(texts))
        for i in range(0, len(order), TOGETHER):
            out[order[i : i + TOGETHER]] = self._score_together([texts[k] for k in order[i : i + TOGETHER]])
        return out

    def _score_together(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """``score`` of texts in order of falling length.

        All step forward together, so those that have ended drop off the end
        of the batch.  The state goes on from one window of steps to the next
        until a text's last word.
        """
        from_word, from_state = self._into_gates()
        embed = np.hstack([self.p["embed"], np.ones((len(self.p["embed"]), 1), np.float32)])
        lengths = np.array([len(t) + 1 for t in texts], np.int64)
        starts = np.concatenate([[0], lengths.cumsum()])
        flat = np.zeros(starts[-1], np.int32)
        for start, t in zip(starts, texts, strict=False):
            flat[start : start + len(t)] = t
        starts, left = starts[:-1], (len(texts) - np.bincount(lengths).cumsum()).tolist()  # texts longer than each step
        total = np.zeros(len(texts))
        h = np.zeros((WIDTH, len(texts)), np.float32)
        before = np.zeros(len(texts), np.int32)
        step = 0
        while left[step]:
            states, targets, held = [], [], 0
            while left[step] and held < AT_ONCE:
                active = left[step]
                h = h[:, :active]
                h = self._gates(from_word @ embed.take(before[:active], axis=0).T, from_state @ h, h)[0]
                before = flat[starts[:active] + step]
                states.append(h)
                targets.append(before)
                held += active
                step += 1
            rows = np.ones((held, WIDTH + 1), np.float32)
            np.concatenate([x.T for x in states], out=rows[:, :WIDTH])
            found = self.log_chances(rows, np.concatenate(targets))
            total += np.bincount(np.concatenate([np.arange(len(x)) for x in targets]), found, len(total))
        return total

    def _window(self, h: np.ndarray, inputs: np.ndarray, targets: np.ndarray):
        """Loss gradients of one window (``[step, lane]``) with the state cut off before it; returns the last state too.

        Within the steps, arrays have a row for each unit and a column for each
        lane, so that every gate is one block of memory.
        """
        p, steps, g = self.p, [], {}
        shape, kind = inputs.shape, p["state"].dtype
        from_word, from_state = self._into_gates()
        embedded = np.ones((*shape, WIDTH + 1), kind)  # the last column is for the bias
        embedded[:, :, :WIDTH] = p["embed"].take(inputs, axis=0)
        goes_on = (inputs != 0).astype(np.float32)
        states = np.ones((*shape, WIDTH + 1), kind)
        h = h.T
        for x, on, state in zip(embedded, goes_on, states, strict=True):
            h = h * on
            after, *gates = self._gates(from_word @ x.T, from_state @ h, h)
            steps.append((h, *gates))
            state[:, :WIDTH] = after.T
            h = after
        wanted = targets.ravel()
        order, parts = self._by_class(wanted)
        states, wanted = states.reshape(-1, WIDTH + 1).take(order, axis=0), wanted[order]  # by class from here on
        classes, words = self._outward()
        group = self.class_of[wanted]
        loss, (by_class,), back = self._learn_choice(states, [(slice(0, len(states)), classes)], group)
        g["class"], g["class_bias"] = by_class[:WIDTH], by_class[WIDTH]
        more, by_words, inside = self._learn_choice(states, [(rows, words[:, part]) for rows, part in parts], wanted - self.borders[group])
        loss += more
        back += inside
        by_word = np.zeros_like(words)
        for (_, part), x in zip(parts, by_words, strict=True):
            by_word[:, part] = x
        g["word"], g["word_bias"] = np.ascontiguousarray(by_word[:WIDTH].T), by_word[WIDTH]
        unsorted = np.empty_like(back)
        unsorted[order] = back
        back = np.ascontiguousarray(unsorted.reshape(*shape, -1)[:, :, :WIDTH].transpose(0, 2, 1))
        later, to_words = np.zeros_like(h), np.empty((*shape, WIDTH), kind)
        by_input, by_state = np.zeros((3 * WIDTH, WIDTH + 1), kind), np.zeros((3 * WIDTH, WIDTH), kind)
        inner = np.empty((3 * WIDTH, shape[1]), kind)
        to_keep, to_reset, to_fresh = inner.reshape(3, WIDTH, -1)
        for t in range(len(inputs) - 1, -1, -1):
            before, keep, reset, fresh, u = steps[t]
            d = back[t]
            d += later
            kept = d * keep
            np.subtract(d, kept, out=to_fresh)
            np.subtract(before, fresh, out=to_keep)
            to_keep *= kept
            to_keep *= 1 - keep
            fresh *= fresh
            to_fresh *= np.subtract(1, fresh, out=fresh)
            to_u = to_fresh * reset
            np.subtract(1, reset, out=to_reset)
            to_reset *= to_u
            to_reset *= u
            by_input += inner @ embedded[t]
            np.matmul(inner.T, p["input"].T, out=to_words[t])
            to_fresh[:] = to_u  # what reaches the state before passes the reset gate
            by_state += inner @ before.T
            later = p["state"] @ inner
            later += kept
            later *= goes_on[t]
        g["state"], g["input"], g["bias"] = by_state.T, by_input[:, :WIDTH].T, by_input[:, WIDTH]
        g["embed"] = _row_sums(inputs.ravel(), to_words.reshape(-1, WIDTH), len(p["embed"]))
        return loss, g, h.T

    def weights(self) -> np.ndarray:
        """All weights end to end."""
        return np.concatenate([v.ravel() for v in self.p.values()])

    def set_weights(self, flat: np.ndarray) -> None:
        """Take over what ``weights`` of a network of the same shape gave."""
        ends = np.cumsum([v.size for v in self.p.values()])
        for (k, v), part in zip(self.p.items(), np.split(flat, ends[:-1]), strict=True):
            self.p[k] = part.reshape(v.shape).astype(np.float32)

    def fit(self, texts: Sequence[np.ndarray], *, lanes: int = 128, steps: int = 20, rounds: int = 1, rate: float = 0.02,
            last_rate: float = 0.0) -> list[float]:
        """Learn from ``texts`` by truncated backpropagation; returns the mean loss per word of each round.

        The texts, each with its end, lie end to end in ``lanes`` parallel
        lanes.  Each window of ``steps`` words starts from the state that the
        one before it left.  The rate falls from ``rate`` to ``last_rate``.
        """
        if not len(texts):
            return []
        stream = np.concatenate([np.append(t, 0) for t in texts]).astype(np.int32)
        lanes = max(1, min(lanes, len(stream) // (2 * steps)))
        width = -(-len(stream) // lanes)
        stream = np.resize(stream, lanes * width).reshape(lanes, width).T  # the last lane ends with words of the first
        inputs = np.vstack([np.zeros((1, lanes), np.int32), stream[:-1]])
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        spread = {k: np.zeros_like(v) for k, v in self.p.items()}
        losses, n, updates = [], 0, rounds * -(-width // steps)
        for _ in range(rounds):
            h, total = np.zeros((lanes, WIDTH), np.float32), 0.0
            for at in range(0, width, steps):
                loss, gradients, h = self._window(h, inputs[at : at + steps], stream[at : at + steps])
                total += loss
                n += 1
                pace = (rate + (last_rate - rate) * n / (updates + 1)) * (1 - 0.99**n) ** 0.5 / (1 - 0.9**n)
                scale = 1 / (lanes * steps)
                for k, whole in gradients.items():
                    flat = [x.reshape(-1) for x in (whole, mean[k], spread[k], self.p[k])]
                    for start in range(0, whole.size, IN_CACHE):  # the tables of words are large
                        g, average, squares, weights = (x[start : start + IN_CACHE] for x in flat)
                        g *= 0.1 * scale
                        np.minimum(g, 0.1, out=g)
                        np.maximum(g, -0.1, out=g)
                        average *= 0.9
                        average += g
                        g *= g
                        squares *= 0.99
                        squares += g
                        np.sqrt(squares, out=g)
                        g += 1e-6
                        np.divide(average, g, out=g)
                        g *= pace
                        weights -= g
            losses.append(float(total / stream.size))
        return losses
