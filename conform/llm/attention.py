"""A small causal self-attention model over subword ids, in NumPy.

Ids are put in classes: frequent ids have one of their own, the rest share classes
by frequency. Classes form groups, and ids that begin a word never share a group with others.
Attention over the last ids predicts the next one's group, and then its class in this group, which takes far fewer
exponentials than choosing among all classes at once. Within a class, ids have the shares that they have in the whole corpus.

Texts are laid out one behind another and cut into overlapping windows. Each window scores its
second half, so every id is scored once and sees at least ``HALF`` ids before it.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

HALF, WIDTH, GROUPS, MEMBERS = 16, 16, 16, 12
CLASSES = GROUPS * MEMBERS

# Half windows that are scored at once; few enough for their scores to stay in the processor's cache.
TOGETHER = 64

# Half windows in one step of training.
BATCH = 48

# Each query in the second half sees the ids up to its own place, across both halves.
SEEN = (np.arange(2 * HALF)[None] <= np.arange(HALF)[:, None] + HALF).astype(np.float32)

# Where the numbers of each class's embedding lie in the table of them all.
PLACES = np.arange((CLASSES + 1) * WIDTH).reshape(-1, WIDTH)

# A row for each group, with a 1 in its own column.
ONE_GROUP = np.eye(GROUPS, dtype=np.float32)

# Scores are kept within these bounds either way, so that their exponentials stay finite and above 0.
STEEPEST = 60


class AttentionModel:
    """Parameters, what they predict, and how they are trained."""

    def __init__(self, counts: np.ndarray, opens: np.ndarray, seed: int = 3) -> None:
        """``counts`` of every id in the corpus fix the classes and the shares within them; ``opens`` marks ids that begin a word."""
        rng, smooth = np.random.default_rng(seed), counts + 0.1
        self.opening = min(max(round(GROUPS * float(smooth @ opens / smooth.sum())), 1), GROUPS - 1)
        self.class_of = np.empty(len(counts), np.int64)
        for chosen, first, groups in ((opens, 0, self.opening), (~opens, self.opening, GROUPS - self.opening)):
            ids, room = np.flatnonzero(chosen), groups * MEMBERS
            ids = ids[np.argsort(-counts[ids], kind="stable")]
            own = min(room * 3 // 4, len(ids))
            mass = np.cumsum(np.sqrt(smooth[ids[own:]]))
            shared = (mass / mass[-1] * (room - own) * (1 - 1e-9)).astype(np.int64) if len(mass) else np.zeros(0, np.int64)
            self.class_of[ids] = first * MEMBERS + np.concatenate([np.arange(own), own + shared])
        totals = np.bincount(self.class_of, smooth, CLASSES)
        self.share = np.log(smooth / totals[self.class_of])
        scale = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        prior = lambda sizes: np.log(np.maximum(sizes / smooth.sum(), 1e-9)).astype(np.float32)
        members = totals.reshape(GROUPS, MEMBERS)
        # Queries and keys only ever meet in a product, so one matrix stands for both of their projections.
        self.weights = {"embed": scale(CLASSES + 1, WIDTH), "match": scale(WIDTH, WIDTH), "value": scale(WIDTH, WIDTH), "place": np.zeros((HALF, 2 * HALF), np.float32),
                        "group": scale(WIDTH, GROUPS) * np.float32(0.1), "group_bias": prior(members.sum(axis=1)),
                        "gate": 1 + scale(GROUPS, WIDTH), "member": scale(WIDTH, MEMBERS) * np.float32(0.1), "member_bias": prior(members)}

    def _predict(self, before: np.ndarray) -> np.ndarray:
        """What the model knows after each place of the second halves; ``before`` has one row of half windows more than that."""
        x = self.weights["embed"].take(before, axis=0)
        seen = np.concatenate([x[:-1], x[1:]], axis=1)
        return self._attend(seen, np.ascontiguousarray(seen.transpose(0, 2, 1)))[0]

    def _attend(self, seen: np.ndarray, across: np.ndarray) -> tuple[np.ndarray, ...]:
        """States after the second halves' places, one a row; queries, attention, and what it gathered.

        ``seen`` are embedded windows, and ``across`` are the same with their last two axes exchanged.
        """
        w = self.weights
        late = seen[:, HALF:].reshape(-1, WIDTH)
        # One product over all places is much faster than one for each window.
        query = (late @ (w["match"] * WIDTH**-0.5)).reshape(-1, HALF, WIDTH)
        heat = query @ across
        heat += w["place"]
        _exp(heat)
        heat *= SEEN
        heat /= (heat.reshape(-1, 2 * HALF) @ np.ones(2 * HALF, heat.dtype)).reshape(-1, HALF, 1)
        gathered = (heat @ seen).reshape(-1, WIDTH)
        return late + gathered @ w["value"], query, heat, gathered

    def _group_scores(self, state: np.ndarray) -> np.ndarray:
        return self.weights["group"].T @ state.T + self.weights["group_bias"][:, None]

    def _member_scores(self, gated: np.ndarray, group: np.ndarray) -> np.ndarray:
        return self.weights["member"].T @ gated.T + self.weights["member_bias"].T.take(group, axis=1)

    def _lay_out(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Classes in rows of half windows, an empty one before each text; those empty rows, each text's number of others, and each id's place."""
        halves = -(-sizes // HALF)
        starts = np.cumsum(np.concatenate([[0], halves + 1]))[:-1]
        at = np.repeat((starts + 1) * HALF - np.cumsum(sizes) + sizes, sizes) + np.arange(len(ids))
        classes = np.full((int((halves + 1).sum()), HALF), CLASSES, np.int64)
        classes.ravel()[at] = self.class_of[ids]
        return classes, starts, halves, at

    def score(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each id, the logarithms of its probability after those before it, and of that of any id that begins a word.

        ``ids`` holds all texts one after another, of ``sizes`` ids each.
        """
        classes, starts, halves, at = self._lay_out(ids, sizes)
        before = np.concatenate([[CLASSES], classes.ravel()[:-1]]).reshape(classes.shape)
        before[starts] = CLASSES
        before[(starts + 1)[halves > 0], 0] = CLASSES
        logs, begins = np.zeros((2, *classes.shape), np.float32)
        for i in range(0, len(before) - 1, TOGETHER):
            state = self._predict(before[i:i + TOGETHER + 1])
            rows = slice(i + 1, i + 1 + len(state) // HALF)
            group, member = _group_and_member(classes[rows].ravel())
            chosen, shares = _log_shares(self._group_scores(state), group)
            within, _ = _log_shares(self._member_scores(state * self.weights["gate"].take(group, axis=0), group), member)
            logs[rows] = (chosen + within).reshape(-1, HALF)
            begins[rows] = np.log(shares[:self.opening].sum(axis=0)).reshape(-1, HALF)
        return logs.ravel()[at].astype(np.float64) + self.share[ids], begins.ravel()[at].astype(np.float64)

    def vector(self) -> np.ndarray:
        """A copy of all parameters, one after another."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def use(self, vector: np.ndarray) -> None:
        """Take the parameters from ``vector``; they go on sharing its memory."""
        parts = np.split(vector, np.cumsum([w.size for w in self.weights.values()])[:-1])
        self.weights = {k: part.reshape(w.shape) for (k, w), part in zip(self.weights.items(), parts)}

    def train(self, blocks: Iterable[tuple[np.ndarray, np.ndarray]], rate: float = 0.01, repeats: int = 1, seed: int = 5) -> int:
        """Fit by Adam to every id of the blocks, which are as in ``score``; the number of ids.

        A block's half windows are taken in random order, ``repeats`` times each.
        """
        rng, step, n = np.random.default_rng(seed), 0, 0
        vector = self.vector()
        self.use(vector)
        first, second = np.zeros((2, len(vector)), vector.dtype)
        for ids, sizes in blocks:
            n += len(ids)
            classes, starts, _, _ = self._lay_out(ids, sizes)
            flat = np.append(CLASSES, classes.ravel())
            filled, opening = np.ones(len(classes), bool), np.zeros(len(classes) + 1, bool)
            filled[starts], opening[starts + 1] = False, True
            filled = np.flatnonzero(filled)
            for _ in range(repeats):
                order = rng.permutation(filled)
                for chosen in np.array_split(order, -(-len(order) // BATCH)) if len(order) else []:
                    windows = flat[(chosen[:, None] - 1) * HALF + np.arange(2 * HALF + 1)]
                    windows[opening[chosen], 0] = CLASSES
                    slopes = self._slopes(windows)[1]
                    slope = np.concatenate([slopes[k].ravel() for k in self.weights])
                    step += 1
                    first += 0.1 * (slope - first)
                    second += 0.01 * (slope**2 - second)
                    pace = rate * min(1, step / 50) / (1 - 0.9**step)
                    vector -= pace * first / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        return n

    def _slopes(self, classes: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over the windows' second halves, and its slope in every parameter."""
        w = self.weights
        before, target = classes[:, :-1], classes[:, HALF + 1:].ravel()
        seen = w["embed"].take(before, axis=0)
        across = np.ascontiguousarray(seen.transpose(0, 2, 1))
        state, query, heat, gathered = self._attend(seen, across)
        real = (target < CLASSES).astype(state.dtype)
        # A NumPy integer as the divisor would make this double precision, and everything after it slower.
        part = real / max(int(np.count_nonzero(real)), 1)
        group, member = _group_and_member(target)
        in_group, gate = ONE_GROUP.take(group, axis=0), w["gate"].take(group, axis=0)
        gated = state * gate
        coarse, wrong_group = _loss(self._group_scores(state), group, part)
        fine, wrong_member = _loss(self._member_scores(gated, group), member, part)
        d_gated = wrong_member.T @ w["member"].T
        d_state = wrong_group.T @ w["group"].T + d_gated * gate
        d_gathered = d_state @ w["value"].T
        d_heat = d_gathered.reshape(query.shape) @ across
        # The mean slope over a place's attention is the slope along what it gathered.
        d_heat -= ((gathered * d_gathered) @ np.ones((WIDTH, 1), state.dtype)).reshape(-1, HALF, 1)
        d_heat *= heat
        d_query = (d_heat @ seen).reshape(-1, WIDTH)
        d_seen = heat.transpose(0, 2, 1) @ d_gathered.reshape(query.shape)
        d_seen += d_heat.transpose(0, 2, 1) @ query
        d_seen[:, HALF:] += (d_state + d_query @ (w["match"].T * WIDTH**-0.5)).reshape(query.shape)
        embed = np.bincount(PLACES.take(before, axis=0).ravel(), d_seen.ravel(), w["embed"].size).reshape(w["embed"].shape).astype(seen.dtype)
        return coarse + fine, {
            "embed": embed, "match": seen[:, HALF:].reshape(-1, WIDTH).T @ d_query * WIDTH**-0.5, "value": gathered.T @ d_state,
            "place": d_heat.sum(axis=0), "group": (wrong_group @ state).T, "group_bias": wrong_group.sum(axis=1),
            "gate": in_group.T @ (d_gated * state), "member": (wrong_member @ gated).T, "member_bias": (wrong_member @ in_group).T}


def _group_and_member(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each class's group, and its number in this group; places without a class count as the last one."""
    known = np.minimum(classes, CLASSES - 1)
    group = known // MEMBERS
    return group, known - group * MEMBERS


def _exp(scores: np.ndarray) -> None:
    np.clip(scores, -STEEPEST, STEEPEST, out=scores)
    np.exp(scores, out=scores)


def _log_shares(scores: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The logarithm of each column's share at ``own``, and all shares."""
    _exp(scores)
    scores /= scores.sum(axis=0)
    return np.log(scores.take(_flat(own))), scores


def _flat(own: np.ndarray) -> np.ndarray:
    """Where row ``own`` of each column lies in a table that is read row by row."""
    return own * len(own) + np.arange(len(own))


def _loss(scores: np.ndarray, own: np.ndarray, part: np.ndarray) -> tuple[float, np.ndarray]:
    """Loss over all columns, each weighted by its ``part``, and its slope in every score: shares less 1 for the right one."""
    logs, slopes = _log_shares(scores, own)
    slopes.reshape(-1)[_flat(own)] -= 1
    slopes *= part
    return -float(logs @ part), slopes
