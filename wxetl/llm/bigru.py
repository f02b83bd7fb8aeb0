"""A small bidirectional gated recurrent network over bytes, in numpy.

The network reads windows of text from both ends and gives class probabilities at every
byte. It is trained by backpropagation through time with Adam. Arrays are laid out as
(units, windows), so each step works on whole rows.
"""

from __future__ import annotations

import numpy as np

PAD = 256  # stands behind the end of a short window

Weights = dict[str, np.ndarray]


def new_weights(units: int, classes: int, seed: int = 1) -> Weights:
    """Random initial weights of both directions and of the output layer."""
    rng = np.random.default_rng(seed)
    w: Weights = {}
    for side in ("f", "b"):
        w[f"{side}_in"] = rng.normal(0, 0.3, (3 * units, PAD + 1))
        w[f"{side}_rec"] = rng.normal(0, 1 / np.sqrt(units), (3 * units, units))
    w["out"] = rng.normal(0, 0.3, (classes, 2 * units))
    w["bias"] = np.zeros((classes, 1))
    return {k: v.astype(np.float32) for k, v in w.items()}


def _run(w: Weights, side: str, x: np.ndarray, kept: dict | None = None) -> np.ndarray:
    """Hidden states of one direction: (steps, units, windows). x is (steps, windows)."""
    table, rec = w[f"{side}_in"], w[f"{side}_rec"]
    steps, n = x.shape
    units = rec.shape[1]
    states = np.empty((steps, units, n), dtype=np.float32)
    h = np.zeros((units, n), dtype=np.float32)
    gates = np.empty((3 * units, n), dtype=np.float32)
    back = np.empty((3 * units, n), dtype=np.float32)
    for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
        np.take(table, x[t], axis=1, out=gates, mode="clip")
        np.matmul(rec, h, out=back)
        zr = gates[: 2 * units]
        zr += back[: 2 * units]
        # The logistic function, by way of the faster tanh.
        zr *= 0.5
        np.tanh(zr, out=zr)
        zr += 1
        zr *= 0.5
        z, r, new = gates[:units], gates[units : 2 * units], gates[2 * units :]
        if kept is not None:
            kept[t] = (h.copy(), z.copy(), r.copy(), back[2 * units :].copy())
        back[2 * units :] *= r
        new += back[2 * units :]
        np.tanh(new, out=new)
        if kept is not None:
            kept[t] += (new.copy(),)
        np.subtract(h, new, out=states[t])
        states[t] *= z
        states[t] += new
        h = states[t]
    return states


def position_probabilities(w: Weights, x: np.ndarray) -> np.ndarray:
    """Class probabilities at every byte: (steps, classes, windows)."""
    units = w["f_rec"].shape[1]
    p = np.matmul(w["out"][:, :units], _run(w, "f", x))
    p += np.matmul(w["out"][:, units:], _run(w, "b", x))
    p += w["bias"]
    p -= p.max(axis=1, keepdims=True)
    np.exp(p, out=p)
    p /= p.sum(axis=1, keepdims=True)
    return p


def _backwards(w: Weights, side: str, x: np.ndarray, kept: dict, d_states: np.ndarray, grads: Weights) -> None:
    rec = w[f"{side}_rec"]
    units = rec.shape[1]
    d_in, d_rec = np.zeros_like(w[f"{side}_in"]), np.zeros_like(rec)
    dh = np.zeros_like(d_states[0])
    steps = range(len(x) - 1, -1, -1) if side == "f" else range(len(x))
    every = np.arange(PAD + 1)[:, None]
    for t in steps:
        before, z, r, back, new = kept[t]
        dh = dh + d_states[t]
        d_new = dh * (1 - z) * (1 - new * new)
        d_z = dh * (before - new) * z * (1 - z)
        d_r = d_new * back * r * (1 - r)
        d_gates = np.concatenate([d_z, d_r, d_new])
        d_in += d_gates @ (x[t] == every).T.astype(np.float32)
        d_back = np.concatenate([d_z, d_r, d_new * r])
        d_rec += d_back @ before.T
        dh = dh * z + rec.T @ d_back
    grads[f"{side}_in"], grads[f"{side}_rec"] = d_in, d_rec


def gradients(w: Weights, x: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy over all bytes, and its gradient. labels has one class a window."""
    units = w["f_rec"].shape[1]
    kept_f: dict = {}
    kept_b: dict = {}
    states = np.concatenate([_run(w, "f", x, kept_f), _run(w, "b", x, kept_b)], axis=1)
    logits = np.matmul(w["out"], states) + w["bias"]
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    real = (x != PAD).astype(np.float32)[:, None, :]
    count = max(float(real.sum()), 1.0)
    at_label = p[:, labels, np.arange(x.shape[1])][:, None, :]
    loss = float(-(np.log(at_label + 1e-9) * real).sum() / count)
    d = p.copy()
    d[:, labels, np.arange(x.shape[1])] -= 1
    d *= real / count
    grads: Weights = {
        "out": np.einsum("tcn,tun->cu", d, states, optimize=True),
        "bias": d.sum(axis=(0, 2))[:, None],
    }
    d_states = np.matmul(w["out"].T, d)
    _backwards(w, "f", x, kept_f, d_states[:, :units], grads)
    _backwards(w, "b", x, kept_b, d_states[:, units:], grads)
    return loss, grads


def train(
    x: np.ndarray, labels: np.ndarray, classes: int, units: int = 8, steps: int = 400, batch: int = 512, seed: int = 1
) -> Weights:
    """Fit the network to windows x (windows, steps) of known class."""
    w = new_weights(units, classes, seed)
    rng = np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(x), batch)
        _, grads = gradients(w, np.ascontiguousarray(x[pick].T), labels[pick])
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
        rate = 0.02 * (1 - step / (steps + 1)) / max(1.0, norm)
        for k, g in grads.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            w[k] -= (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return w
