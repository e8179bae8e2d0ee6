"""A gated recurrent network over word classes, in numpy, trained by truncated backpropagation.

Class 0 is the end of a text; it also stands before the first word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CLASSES = 128
STATE = 32
WINDOW = 32
STREAMS = 128
RATE = 4e-3

Weights = dict[str, np.ndarray]


def fresh(seed: int = 1) -> Weights:
    r = np.random.default_rng(seed)
    draw = lambda *shape: (r.standard_normal(shape) * 0.1).astype(np.float32)
    return {"input": draw(CLASSES, 3 * STATE), "state": draw(STATE, 3 * STATE), "output": draw(STATE, CLASSES), "bias": np.zeros(CLASSES, np.float32)}


def flat(w: Weights) -> np.ndarray:
    return np.concatenate([x.ravel() for x in w.values()])


def shaped(values: np.ndarray) -> Weights:
    out, at = {}, 0
    for name, x in fresh().items():
        out[name] = values[at : at + x.size].reshape(x.shape).astype(np.float32)
        at += x.size
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def step(w: Weights, h: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state after reading classes ``x``, with the values that the backward pass needs."""
    a, b = w["input"][x], h @ w["state"]
    gates = _sigmoid(a[:, : 2 * STATE] + b[:, : 2 * STATE])
    keep, reset = gates[:, :STATE], gates[:, STATE:]
    new = np.tanh(a[:, 2 * STATE :] + reset * b[:, 2 * STATE :])
    return new + keep * (h - new), keep, reset, new, b[:, 2 * STATE :]


def odds(w: Weights, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unscaled probabilities of each next class, and their sums."""
    out = h @ w["output"]
    out += w["bias"]
    # States lie between -1 and 1, which bounds the exponents. Single floats hold up to e**88.
    if np.abs(w["output"]).sum(axis=0).max() + np.abs(w["bias"]).max() > 40:
        out -= out.max(axis=1, keepdims=True)
        np.maximum(out, -80, out=out)
    np.exp(out, out=out)
    return out, out.sum(axis=1)


def gradients(w: Weights, h: np.ndarray, before: np.ndarray, window: np.ndarray) -> tuple[Weights, np.ndarray, float]:
    """Gradients of the mean loss over a window of classes (steps x streams), the last state, and the loss.

    ``before`` has the class before the window in each stream; the window starts at state
    ``h``, and nothing flows back beyond it. Only what depends on the previous step is done step
    by step; classes are read and predicted for the whole window at once.
    """
    inputs = np.vstack([before, window[:-1]])
    steps, states = [], [h]
    for x in inputs:
        after, *rest = step(w, h, x)
        steps.append(rest)
        states.append(after)
        h = after
    after = np.concatenate(states[1:])
    (wrong, total), at = odds(w, after), (np.arange(window.size), window.ravel())
    loss = float((np.log(total) - np.log(wrong[at])).sum()) / window.size
    wrong *= (1 / (total * window.size))[:, None]
    wrong[at] -= 1 / window.size
    from_output = (wrong @ w["output"].T).reshape(*window.shape, STATE)
    back, to_input, to_state = np.zeros_like(h), [], []
    for t in range(len(window) - 1, -1, -1):
        keep, reset, new, b = steps[t]
        back = back + from_output[t]
        d_new = back * (1 - keep) * (1 - new * new)
        d_keep = back * (states[t] - new) * keep * (1 - keep)
        d_reset = d_new * b * reset * (1 - reset)
        to_input.append(np.hstack([d_keep, d_reset, d_new]))
        to_state.append(np.hstack([d_keep, d_reset, d_new * reset]))
        back = back * keep + to_state[-1] @ w["state"].T
    read = inputs[::-1].ravel()
    order = np.argsort(read, kind="stable")
    first = np.flatnonzero(np.diff(read[order], prepend=-1))
    by_class = np.zeros_like(w["input"])
    by_class[read[order[first]]] = np.add.reduceat(np.concatenate(to_input)[order], first)
    state = np.concatenate(states[-2::-1]).T @ np.concatenate(to_state)
    return {"input": by_class, "state": state, "output": after.T @ wrong, "bias": wrong.sum(axis=0)}, h, loss


def windows(texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Texts, one after the other, in STREAMS parallel streams, cut into windows."""
    line = np.concatenate(texts)
    length = -(-len(line) // (STREAMS * WINDOW)) * WINDOW
    streams = np.resize(line, (STREAMS, length)).T
    for t in range(0, length, WINDOW):
        yield streams[t : t + WINDOW]


def trained(w: Weights, texts: list[np.ndarray], updates: int) -> Weights:
    """Weights after whole passes over ``texts`` with at least ``updates`` steps of Adam."""
    w = {k: v.copy() for k, v in w.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    done = 0
    while done < updates:
        h, before = np.zeros((STREAMS, STATE), np.float32), np.zeros(STREAMS, np.int64)
        for window in windows(texts):
            g, h, _ = gradients(w, h, before, window)
            before = window[-1]
            done += 1
            for k in w:
                mean[k] += 0.1 * (g[k] - mean[k])
                square[k] += 0.01 * (g[k] * g[k] - square[k])
                w[k] -= np.float32(RATE) * (mean[k] / (1 - 0.9**done)) / (np.sqrt(square[k] / (1 - 0.99**done)) + np.float32(1e-6))
    return w


def log_likelihoods(w: Weights, classes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Natural log-likelihood of each text; text ``i`` is ``classes[edges[i]:edges[i + 1]]``.

    All texts are read side by side. Each keeps its state from window to window until its end.
    """
    length = np.diff(edges)
    order = np.argsort(-length, kind="stable")
    start, length = edges[:-1][order], length[order]
    total = np.zeros(len(order))
    h = step(w, np.zeros((len(order), STATE), np.float32), np.zeros(len(order), np.int64))[0]
    for t in range(int(length[0]) if len(length) else 0):
        n = int(np.searchsorted(-length, -t, "left"))
        x = classes[start[:n] + t]
        chances, sums = odds(w, h[:n])
        total[:n] += np.log(chances[np.arange(n), x]) - np.log(sums)
        h = step(w, h[:n], x)[0]
    out = np.zeros(len(order))
    out[order] = total
    return out
