"""A character tagger in numpy: bidirectional LSTM with CRF transitions.

Small enough to train on the Spark driver in seconds and to send with tasks.
"""

from __future__ import annotations

import numpy as np

#: Ids of characters: printable ASCII one by one, line breaks, everything else, padding.
N_CHARS = 98
_ids = np.full(128, 96)
_ids[32:127] = np.arange(95)
_ids[[10, 13]] = 95


def char_ids(text: str) -> np.ndarray:
    """One id per code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _ids[np.minimum(points, 127)], 96)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class CharTagger:
    """Tags windows of characters; all windows of a call have one length."""

    def __init__(self, n_tags: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {
            "inputs": rng.normal(0, 0.3, (2, N_CHARS, 4 * hidden)),
            "recurrent": rng.normal(0, 0.25, (2, hidden, 4 * hidden)),
            "output": rng.normal(0, 0.3, (2, hidden, n_tags)),
            "bias": np.zeros(n_tags),
            "moves": np.zeros((n_tags, n_tags)),
        }
        self.p["inputs"][:, :, hidden : 2 * hidden] += 1.0  # remember by default
        self.p = {name: value.astype(np.float32) for name, value in self.p.items()}

    def _run(self, ids: np.ndarray) -> tuple[np.ndarray, list]:
        """Emission scores (windows, length, tags) and what training needs of each step."""
        n, length = ids.shape
        size, both = self.hidden, np.stack([ids, ids[:, ::-1]])
        h = c = np.zeros((2, n, size), np.float32)
        steps, outs = [], np.empty((2, length, n, size), np.float32)
        side = np.arange(2)[:, None]
        for t in range(length):
            z = self.p["inputs"][side, both[:, :, t]] + h @ self.p["recurrent"]
            gates, new = _sigmoid(z[..., : 3 * size]), np.tanh(z[..., 3 * size :])
            take, keep, show = np.split(gates, 3, axis=-1)
            before, h_before = c, h
            c = keep * c + take * new
            shown = np.tanh(c)
            h = outs[:, t] = show * shown
            steps.append((take, keep, show, new, before, shown, h_before))
        scores = outs[0] @ self.p["output"][0] + outs[1, ::-1] @ self.p["output"][1] + self.p["bias"]
        return scores.transpose(1, 0, 2), [both, steps, outs]

    def tag(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tag sequence of each window, and the emission scores."""
        scores, _ = self._run(ids)
        best, came = scores[:, 0], []
        for t in range(1, ids.shape[1]):
            step = best[:, :, None] + self.p["moves"]
            came.append(step.argmax(axis=1))
            best = step.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for back in reversed(came):
            tags.append(back[np.arange(len(ids)), tags[-1]])
        return np.stack(tags[::-1], axis=1), scores

    def _loss_slopes(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the CRF's negative log-likelihood by emission and by transition."""
        n, length, n_tags = scores.shape
        moves = self.p["moves"]
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            back[:, t] = _log_sum(moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        slopes = np.exp(ahead + back - total)
        slopes[np.arange(n)[:, None], np.arange(length), tags] -= 1
        pairs = ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None, :] - total[..., None]
        by_move = np.exp(pairs).sum(axis=(0, 1))
        np.subtract.at(by_move, (tags[:, :-1], tags[:, 1:]), 1)
        return slopes / n, by_move / n

    def _slopes(self, ids: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        scores, (both, steps, outs) = self._run(ids)
        d_scores, d_moves = self._loss_slopes(scores, tags)
        d_scores = d_scores.transpose(1, 0, 2)
        by_side = np.stack([d_scores, d_scores[::-1]])
        slopes = {name: np.zeros_like(value) for name, value in self.p.items()}
        slopes["moves"], slopes["bias"] = d_moves, d_scores.sum(axis=(0, 1))
        slopes["output"] = np.einsum("dtnh,dtnk->dhk", outs, by_side)
        d_outs = by_side @ self.p["output"].transpose(0, 2, 1)[:, None]
        d_h = d_c = np.zeros_like(outs[:, 0])
        steps_back = np.empty((*outs.shape[:3], 4 * self.hidden), np.float32)
        for t in range(ids.shape[1] - 1, -1, -1):
            take, keep, show, new, before, shown, h_before = steps[t]
            d_h = d_h + d_outs[:, t]
            d_c = d_c + d_h * show * (1 - shown * shown)
            d_z = np.concatenate([
                d_c * new * take * (1 - take), d_c * before * keep * (1 - keep),
                d_h * shown * show * (1 - show), d_c * take * (1 - new * new),
            ], axis=-1)
            steps_back[:, t] = d_z
            slopes["recurrent"] += h_before.transpose(0, 2, 1) @ d_z
            d_h, d_c = d_z @ self.p["recurrent"].transpose(0, 2, 1), d_c * keep
        at_steps = both.transpose(0, 2, 1).reshape(2, 1, -1)
        which = (at_steps == np.arange(N_CHARS)[:, None]).astype(np.float32)
        slopes["inputs"] = which @ steps_back.reshape(2, -1, 4 * self.hidden)
        return slopes

    def fit(self, ids: np.ndarray, tags: np.ndarray, epochs: int = 8, batch: int = 128, rate: float = 0.02) -> None:
        """Train with Adam on windows of character ids and their tags."""
        rng, step = np.random.default_rng(1), 0
        mean = {name: np.zeros_like(value) for name, value in self.p.items()}
        spread = {name: np.zeros_like(value) for name, value in self.p.items()}
        for epoch in range(epochs):
            order = rng.permutation(len(ids))
            for at in range(0, len(order), batch):
                step += 1
                some = order[at : at + batch]
                for name, slope in self._slopes(ids[some], tags[some]).items():
                    slope = np.clip(slope, -1, 1)
                    mean[name] = 0.9 * mean[name] + 0.1 * slope
                    spread[name] = 0.99 * spread[name] + 0.01 * slope * slope
                    change = mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-6)
                    self.p[name] = (self.p[name] - rate * (1 - epoch / epochs) * change).astype(np.float32)
