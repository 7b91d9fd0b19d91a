"""A linear-chain conditional random field over word shapes, in numpy."""

from __future__ import annotations

import re

import numpy as np

#: Words that announce a secret value.
CUES = re.compile(r"passw|secret|token|api.?key|access.?key|credential", re.I)
MARKED = re.compile(r"[0-9@]")
SHAPES = str.maketrans({c: k for k, cs in (("d", "0123456789"), ("x", "abcdefghijklmnopqrstuvwxyz"),
                                           ("X", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")) for c in cs})
OUTSIDE = "O"


def word_features(word: str) -> tuple[str, ...]:
    """Shape features of one blank-separated word.

    Words without a digit or ``@`` have one shape.  For the others the shape writes
    letters as x or X and digits as d and shortens runs; further features count
    digits, changes between letters and digits, and length.
    """
    if not MARKED.search(word):
        return ("cue",) if CUES.search(word) else ("plain",)
    core = word.strip("\"'`.,;:!?()[]{}<>")
    shape = re.sub(r"(.)\1+", r"\1", re.sub(r"[^\x00-\x7F]", "x", core.translate(SHAPES)))
    digits = sum(map(core.count, "0123456789"))
    changes = len(re.findall(r"d[xX]|[xX]d", shape))
    found = [f"shape {shape[:8]}", f"digits {min(digits, 20) // 4}", f"length {min(len(core), 40) // 8}",
             f"changes {min(changes, 4)}"]
    if re.fullmatch(r"[^@]+@[^@]+\.[^@]+", core):
        found.append("address")
    if re.fullmatch(r"\+?[(]?d[)]?([-. /]d)*", shape):
        found.append(f"number {min(digits, 20)}")
    if core[:1] == "+":
        found.append("plus")
    if CUES.search(core):
        found.append("cue with value" if "=" in core[:-1] or ":" in core[:-1] else "cue")
    return tuple(found)


class ChainModel:
    """Emission weights per feature and label, and label-to-label transitions.

    Label 0 is "outside"; sequences start and end next to an outside word.
    Transitions are held back more than emissions, so that most words are settled
    by their own shape.
    """

    def __init__(self, labels: list[str], sentences: list[tuple[list[str], list[int]]], steps: int = 200, decay: float = 0.0003):
        self.labels = labels
        words = [[word_features(w) for w in sentence] for sentence, _ in sentences]
        self.index = {f: k for k, f in enumerate(sorted({f for s in words for w in s for f in w}))}
        n = len(labels)
        active = [np.zeros((len(s), len(self.index))) for s in words]
        for table, sentence in zip(active, words):
            for row, features in zip(table, sentence):
                row[[self.index[f] for f in features]] = 1
        weights = np.zeros((len(self.index), n))
        moves = np.zeros((n, n))
        moment = [np.zeros_like(weights), np.zeros_like(moves)]
        speed = [np.zeros_like(weights), np.zeros_like(moves)]
        for step in range(1, steps + 1):
            slope = [-decay * len(sentences) * weights, -30 * decay * len(sentences) * moves]
            for table, (_, truth) in zip(active, sentences):
                belief, pairs = _marginals(table @ weights, moves)
                slope[0] += table.T @ (np.eye(n)[truth] - belief)
                np.add.at(slope[1], ([0, *truth], [*truth, 0]), 1)
                slope[1] -= pairs
            for k, value in enumerate((weights, moves)):
                moment[k] = 0.9 * moment[k] + 0.1 * slope[k]
                speed[k] = 0.99 * speed[k] + 0.01 * slope[k] ** 2
                value += 0.1 * (moment[k] / (1 - 0.9 ** step)) / (np.sqrt(speed[k] / (1 - 0.99 ** step)) + 1e-8)
        self.weights, self.moves = weights, moves

    def emission(self, word: str) -> np.ndarray:
        known = [self.index[f] for f in word_features(word) if f in self.index]
        return self.weights[known].sum(0)

    def decode(self, scores: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The best label of every word; ``scores`` holds the emissions of all
        sequences one after another, ``ends`` where each sequence ends.

        A word that favours "outside" by more than its two transitions can outweigh is
        outside on every best path.  Sequences are cut at such words, and what lies
        between is decoded together, one step of all pieces at a time.
        """
        gain = (self.moves - self.moves[:, :1]).max(0) + (self.moves - self.moves[:1]).max(1)
        certain = (scores[:, :1] - scores[:, 1:] > gain[1:]).all(1)
        out = np.zeros(len(scores), np.int64)
        open_ = np.flatnonzero(~certain)
        if not len(open_):
            return out
        first = np.zeros(len(scores) + 1, bool)
        first[ends] = True
        starts = np.r_[True, (np.diff(open_) > 1) | first[open_[1:]]]
        begin = open_[starts]
        length = np.diff(np.r_[np.flatnonzero(starts), len(open_)])
        for size in np.unique(length):
            at = begin[length == size]
            best = scores[at] + self.moves[0]
            back = []
            for k in range(1, size):
                paths = best[:, :, None] + self.moves
                back.append(paths.argmax(1))
                best = paths.max(1) + scores[at + k]
            label = (best + self.moves[:, 0]).argmax(1)
            out[at + size - 1] = label
            for k in range(size - 1, 0, -1):
                label = back[k - 1][np.arange(len(at)), label]
                out[at + k - 1] = label
        return out


def _marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and expected transition counts."""
    total = lambda table, axis: (top := table.max(axis)) + np.log(np.exp(table - np.expand_dims(top, axis)).sum(axis))
    n = len(scores)
    ahead, behind = np.empty_like(scores), np.empty_like(scores)
    ahead[0] = moves[0] + scores[0]
    for t in range(1, n):
        ahead[t] = total(ahead[t - 1][:, None] + moves, 0) + scores[t]
    behind[-1] = moves[:, 0]
    for t in range(n - 2, -1, -1):
        behind[t] = total(moves + scores[t + 1] + behind[t + 1], 1)
    whole = total(ahead[-1] + moves[:, 0], 0)
    belief = np.exp(ahead + behind - whole)
    pairs = np.zeros_like(moves)
    pairs[0] += belief[0]
    pairs[:, 0] += belief[-1]
    for t in range(1, n):
        pairs += np.exp(ahead[t - 1][:, None] + moves + scores[t] + behind[t] - whole)
    return belief, pairs
