"""A gated recurrent language model over words, trained with truncated backpropagation.

The output softmax is factored: first the word's class, then the word within
its class.  The most frequent words have ids and classes by rank; every other
word belongs to one last class, whose words are told apart outside the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

CLASSES = CLASS_WORDS = 64
HEAD = CLASSES * CLASS_WORDS
TAIL = HEAD  # the id of all words that are not among the most frequent ones
STATES = 16
STEPS = 24  # backpropagation reaches at least this far; the state is carried on
LONGEST_WINDOW = 512
PIECE = 1024  # words of a long text that are learned from one after another; its pieces are learned from side by side
TEXTS = 512  # scored or learned from at once
RATE = 0.05


def sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.tanh(x * np.float32(0.5))
    x += 1
    x *= np.float32(0.5)
    return x


def softmax(x: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probability of one entry in each row; all entries' exponentials and their sums."""
    x -= x.max(initial=-np.inf)
    logs = x[np.arange(len(x)), chosen]
    powers = np.exp(x, out=x)
    sums = powers @ np.ones(x.shape[1], np.float32) + np.float32(1e-37)
    return logs - np.log(sums), powers, sums


def softmax_error(powers: np.ndarray, sums: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Slopes of the negative log probabilities."""
    powers /= sums[:, None]
    powers[np.arange(len(powers)), chosen] -= 1
    return powers


class RecurrentModel:
    """Weights: ``input`` by word, ``state``, ``classes`` and ``words`` of each class, the last two with biases in their last rows."""

    def __init__(self, counts: np.ndarray, tail: int):
        """``counts`` of the most frequent words by rank and of all others; the model starts with their frequencies."""
        random = np.random.default_rng(0)
        draw = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
        known = np.zeros(HEAD)
        known[: len(counts)] = counts
        by_class = known.reshape(CLASSES, CLASS_WORDS)
        self.input, self.state = draw(HEAD + 1, 3 * STATES), draw(STATES, 3 * STATES)
        self.classes, self.words = draw(STATES + 1, CLASSES + 1), draw(CLASSES, STATES + 1, CLASS_WORDS)
        with np.errstate(divide="ignore"):
            self.classes[-1] = np.maximum(np.log([*by_class.sum(axis=1), tail + 1]), -30)
            bias = np.maximum(np.log(by_class), -30)
        self.words[:, -1] = bias - bias.max(axis=1, keepdims=True)

    def weights(self) -> list[np.ndarray]:
        return [self.input, self.state, self.classes, self.words]

    def packed(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.weights()])

    def unpack(self, values: np.ndarray) -> None:
        at = 0
        for x in self.weights():
            x.ravel()[:] = values[at : at + x.size]
            at += x.size

    def window(self, state: np.ndarray, before: np.ndarray, words: np.ndarray, squares: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """New state, and the natural log probability of each word; both arrays are (step, text), -1 after a text's end.

        With ``squares`` (sums of squared slopes) the weights also learn from the window.
        """
        # States and gates are (unit, text), so that each gate is one stretch of memory.
        states, gates = [state], []
        for given in np.ascontiguousarray(self.input[before].transpose(0, 2, 1)):
            own = self.state.T @ states[-1]
            both = sigmoid(given[: 2 * STATES] + own[: 2 * STATES])
            keep, reset = both[:STATES], both[STATES:]
            new = np.tanh(given[2 * STATES :] + reset * own[2 * STATES :])
            gates.append((keep, reset, new, own[2 * STATES :]))
            states.append(new + keep * (states[-1] - new))

        # Words are sorted by class; the ones in the last column meet the biases.
        there = words >= 0
        wanted = words[there]
        group = np.minimum(wanted // CLASS_WORDS, CLASSES)
        order = np.argsort(group.astype(np.int16), kind="stable")
        wanted, group = wanted[order], group[order]
        hidden = np.ones((len(order), STATES + 1), np.float32)
        hidden[:, :STATES] = np.stack(states[1:]).transpose(0, 2, 1)[there][order]
        found, *powers = softmax(hidden @ self.classes, group)
        learning = squares is not None
        if learning:
            slopes = [np.zeros_like(x) for x in self.weights()]
            error = softmax_error(*powers, group)
            slopes[2] = hidden.T @ error
            back = error @ self.classes[:STATES].T
        bounds = np.searchsorted(group, np.arange(CLASSES + 1)).tolist()
        classes = [(c, slice(a, b)) for c, (a, b) in enumerate(pairwise(bounds)) if a < b]
        within = np.empty((bounds[-1], CLASS_WORDS), np.float32)
        for c, some in classes:
            np.matmul(hidden[some], self.words[c], out=within[some])
        place = wanted[: bounds[-1]] % CLASS_WORDS
        inside, *powers = softmax(within, place)
        found[: bounds[-1]] += inside
        if learning:
            error = softmax_error(*powers, place)
            for c, some in classes:
                slopes[3][c] = hidden[some].T @ error[some]
                back[some] += error[some] @ self.words[c, :STATES].T
            back[order] = back.copy()
        found[order] = found.copy()
        logs = np.zeros(words.shape, np.float32)
        logs[there] = found
        if learning:
            self.learn(states, gates, before, there, back, slopes, squares)
        return states[-1], logs

    def learn(self, states: list, gates: list, before: np.ndarray, there: np.ndarray, back: np.ndarray, slopes: list, squares: list) -> None:
        """Backpropagate through the window's steps and move the weights (Adagrad)."""
        hidden = np.zeros((*there.shape, STATES), np.float32)
        hidden[there] = back
        hidden = np.ascontiguousarray(hidden.transpose(0, 2, 1))
        carried = np.zeros_like(states[0])
        inputs = np.empty((len(before), 3 * STATES, before.shape[1]), np.float32)
        for t in range(len(before) - 1, -1, -1):
            keep, reset, new, own = gates[t]
            carried = carried + hidden[t]
            changed = carried * (1 - keep)
            of_new = changed * (1 - new * new)
            inputs[t, :STATES] = changed * keep * (states[t] - new)
            inputs[t, STATES : 2 * STATES] = of_new * own * reset * (1 - reset)
            inputs[t, 2 * STATES :] = of_new
            through = inputs[t].copy()
            through[2 * STATES :] *= reset
            slopes[1] += states[t] @ through.T
            carried = carried * keep + self.state @ through
        ids, rows = before.ravel(), inputs.transpose(0, 2, 1).reshape(-1, 3 * STATES)
        order = np.argsort(ids.astype(np.int16), kind="stable")
        ids = ids[order]
        starts = np.flatnonzero(np.diff(ids, prepend=-1))
        slopes[0][ids[starts]] = np.add.reduceat(rows[order], starts)
        for value, slope, square in zip(self.weights(), slopes, squares):
            slope /= max(1, there.sum()) ** 0.5
            square += slope**2
            value -= RATE * slope / np.sqrt(square + 1e-6)

    def run(self, texts: list[np.ndarray], squares: list[np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Log probabilities of whole texts (arrays of ids that end with the end mark), as numbers of texts and sums.

        Texts of similar length go together and the state passes from window to
        window, through whole texts when they are scored.  With ``squares`` the
        model learns, and the numbers are those of pieces.
        """
        if squares is not None:
            texts = [x[i : i + PIECE] for x in texts for i in range(0, len(x), PIECE)]
        order = np.argsort([-len(x) for x in texts], kind="stable")
        for i in range(0, len(order), TEXTS):
            some = order[i : i + TEXTS]
            lengths = np.array([len(texts[x]) for x in some])
            totals = np.zeros(len(some))
            state = np.zeros((STATES, len(some)), np.float32)
            last = np.full(len(some), TAIL)
            at = 0
            while at < lengths[0]:
                # Where few long texts are left, windows are longer instead of wider.
                live = int((lengths > at).sum())
                steps = min(max(STEPS, STEPS * TEXTS // live), LONGEST_WINDOW, lengths[0] - at)
                words = np.full((steps, live), -1)
                for j in range(live):
                    part = texts[some[j]][at : at + steps]
                    words[: len(part), j] = part
                at += steps
                before = np.concatenate((last[None, :live], words[:-1]))
                before[before < 0] = TAIL
                new, logs = self.window(state[:, :live], before, words, squares)
                state, last = new, np.maximum(words[-1], 0)
                totals[:live] += logs.sum(axis=0, dtype=np.float64)
            yield some, totals
