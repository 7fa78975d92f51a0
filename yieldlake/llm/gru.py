"""A small gated recurrent network over token units, in numpy.

The state after each token predicts the next unit in two steps, the group it belongs to
and its place in the group, so the output costs two short softmaxes instead of a long one.
Documents run side by side in lanes, one after the other in each; the state is carried from
window to window and starts anew with each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GROUPS, PLACES, HIDDEN = 16, 16, 32
UNITS = GROUPS * PLACES
LANES, STEPS = 256, 32
SHAPES = {
    "given": (UNITS, 3 * HIDDEN),
    "state": (HIDDEN, 3 * HIDDEN),
    "group": (HIDDEN, GROUPS),
    "group_at": (GROUPS,),
    "place": (GROUPS, HIDDEN, PLACES),
    "place_at": (GROUPS, PLACES),
}


def start(seed: int = 1) -> dict[str, np.ndarray]:
    """Untrained weights."""
    random = np.random.default_rng(seed)
    return {k: (random.standard_normal(s) * (0 if k.endswith("_at") else 0.1)).astype(np.float32) for k, s in SHAPES.items()}


def flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[k].ravel() for k in SHAPES])


def shaped(values: np.ndarray) -> dict[str, np.ndarray]:
    cuts = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])[:-1]
    return {k: part.reshape(s).astype(np.float32) for (k, s), part in zip(SHAPES.items(), np.split(values, cuts), strict=True)}


def windows(units: np.ndarray, counts: np.ndarray, end: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Deal texts to lanes, longest lanes first, and yield them ``STEPS`` tokens at a time.

    ``units`` holds all texts in a row and ``counts`` their lengths.  Each window has, by step
    and lane, the unit before, the unit to predict, whether a text goes on, and the token's
    index in ``units`` (-1 for none).  Lanes that have ended are left out.
    """
    first = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    lanes: list[list[int]] = [[] for _ in range(min(LANES, len(counts)))]
    sizes = np.zeros(len(lanes), np.int64)
    for at, text in enumerate(order):
        lane = at if at < len(lanes) else int(sizes.argmin())
        lanes[lane].append(text)
        sizes[lane] += counts[text]
    by_size = np.argsort(-sizes, kind="stable")
    steps = -(-int(sizes.max(initial=0)) // STEPS) * STEPS
    index = np.full((len(lanes), steps), -1, np.int64)
    for row, lane in enumerate(by_size):
        index[row, : sizes[lane]] = np.concatenate([np.arange(first[t], first[t] + counts[t]) for t in lanes[lane]])
    opens = np.zeros(len(units) + 1, bool)
    opens[first] = True
    before = np.r_[end, units][:-1]
    before[first] = end
    sizes = sizes[by_size]
    for t in range(0, steps, STEPS):
        part = index[: int((sizes > t).sum()), t : t + STEPS].T
        yield before[part], units[part], ~opens[part], part


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(w: dict[str, np.ndarray], before: np.ndarray, goes_on: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States after each step, and what the way back needs."""
    states, trace = np.empty((*before.shape, HIDDEN), np.float32), []
    given = w["given"][before]
    for t in range(len(before)):
        h = h * goes_on[t][:, None]
        q = h @ w["state"]
        gates = _sigmoid(given[t][:, : 2 * HIDDEN] + q[:, : 2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        n = np.tanh(given[t][:, 2 * HIDDEN :] + r * q[:, 2 * HIDDEN :])
        trace.append((h, q, z, r, n))
        h = n + z * (h - n)
        states[t] = h
    return states, trace


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(np.clip(x, -80, 80))
    return e / (e @ np.ones((e.shape[1], 1), e.dtype))


def _outputs(w: dict[str, np.ndarray], states: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """Natural log-likelihood of each wanted unit, the group softmax, and the place softmax by group."""
    group, place = wanted // PLACES, wanted % PLACES
    groups = _softmax(states @ w["group"] + w["group_at"])
    chance = groups[np.arange(len(wanted)), group]
    order = np.argsort(group.astype(np.uint8), kind="stable")  # radix sort, for short integers only
    cuts, parts = np.searchsorted(group[order], np.arange(GROUPS + 1)), []
    for g in range(GROUPS):
        rows = order[cuts[g] : cuts[g + 1]]
        if len(rows):
            places = _softmax(states[rows] @ w["place"][g] + w["place_at"][g])
            chance[rows] *= places[np.arange(len(rows)), place[rows]]
            parts.append((g, rows, places))
    return np.log(np.maximum(chance, 1e-30)), groups, parts


def likelihood(w: dict[str, np.ndarray], units: np.ndarray, counts: np.ndarray, end: int) -> np.ndarray:
    """Natural log-likelihood of every unit given all before it in its text."""
    out = np.zeros(len(units) + 1)
    h = np.zeros((min(LANES, len(counts)), HIDDEN), np.float32)
    for before, wanted, goes_on, part in windows(units, counts, end):
        states, _ = _run(w, before, goes_on, h[: before.shape[1]])
        h = states[-1]
        out[part.ravel()] = _outputs(w, states.reshape(-1, HIDDEN), wanted.ravel())[0]
    return out[:-1]


class Trainer:
    """Adam over truncated backpropagation, one step for each window."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.w, self.rate, self.step = {k: v.copy() for k, v in weights.items()}, rate, 0
        self.mean, self.square = np.zeros(len(flat(weights)), np.float32), np.zeros(len(flat(weights)), np.float32)

    def learn(self, units: np.ndarray, counts: np.ndarray, end: int) -> None:
        h = np.zeros((min(LANES, len(counts)), HIDDEN), np.float32)
        for before, wanted, goes_on, part in windows(units, counts, end):
            states, trace = _run(self.w, before, goes_on, h[: before.shape[1]])
            h = states[-1]
            self._move(self._slopes(before, wanted, goes_on, part >= 0, states, trace))

    def _slopes(self, before: np.ndarray, wanted: np.ndarray, goes_on: np.ndarray, real: np.ndarray, states: np.ndarray, trace: list[tuple]) -> np.ndarray:
        w, slope = self.w, {k: np.zeros(s, np.float32) for k, s in SHAPES.items()}
        rows, scale = states.reshape(-1, HIDDEN), (real.ravel() / max(real.sum(), 1)).astype(np.float32)
        _, groups, parts = _outputs(w, rows, wanted.ravel())
        groups[np.arange(len(groups)), wanted.ravel() // PLACES] -= 1
        groups *= scale[:, None]
        slope["group"], slope["group_at"] = rows.T @ groups, groups.sum(axis=0)
        back = groups @ w["group"].T
        for g, at, places in parts:
            places[np.arange(len(at)), wanted.ravel()[at] % PLACES] -= 1
            places *= scale[at][:, None]
            slope["place"][g], slope["place_at"][g] = rows[at].T @ places, places.sum(axis=0)
            back[at] += places @ w["place"][g].T
        back = back.reshape(states.shape)
        given, later = np.empty((*before.shape, 3 * HIDDEN), np.float32), np.zeros_like(states[0])
        for t in range(len(before) - 1, -1, -1):
            h, q, z, r, n = trace[t]
            later = later + back[t]
            dn = later * (1 - z) * (1 - n * n)
            at = given[t]
            at[:, :HIDDEN] = later * (h - n) * z * (1 - z)
            at[:, HIDDEN : 2 * HIDDEN] = dn * q[:, 2 * HIDDEN :] * r * (1 - r)
            at[:, 2 * HIDDEN :] = dn
            dq = at.copy()
            dq[:, 2 * HIDDEN :] *= r
            slope["state"] += h.T @ dq
            later = (later * z + dq @ w["state"].T) * goes_on[t][:, None]
        order = np.argsort(before.ravel().astype(np.uint16), kind="stable")
        seen, first = np.unique(before.ravel()[order], return_index=True)
        slope["given"][seen] = np.add.reduceat(given.reshape(-1, 3 * HIDDEN)[order], first, axis=0)
        return flat(slope)

    def _move(self, slope: np.ndarray) -> None:
        self.step += 1
        slope *= min(1.0, 1.0 / (float(np.sqrt(slope @ slope)) + 1e-9))
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope * slope - self.square)
        move = self.mean / (1 - 0.9**self.step) / (np.sqrt(self.square / (1 - 0.99**self.step)) + 1e-8)
        self.w = shaped(flat(self.w) - self.rate * move)
