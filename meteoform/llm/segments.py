"""A semi-Markov conditional random field over short windows of text.

A window is cut into segments: entities of a bounded number of tokens, and
single other tokens.  Features describe a whole segment, so a total digit count
or a check digit can decide where an entity ends and what it is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from math import exp, log

import numpy as np

TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.S)
#: Tokens and characters of the longest entity.
LONGEST = 16
LONGEST_CHARS = 256


def luhn(digits: str) -> bool:
    doubled = [int(x) for x in digits[::-1]]
    return sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(doubled)) % 10 == 0


def _side(char: str) -> str:
    return "edge" if not char or char.isspace() else "digit" if char.isdigit() else "letter" if char.isalpha() else char


def segment_features(text: str, start: int, end: int) -> list[str]:
    """What a segment looks like as a whole."""
    span = text[start:end]
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    count = len(digits)
    features = [
        "always", f"left {_side(text[start - 1:start])}", f"right {_side(text[end:end + 1])}", f"first {_side(span[0])}",
        f"last {_side(span[-1])}", "letters" if any(x.isalpha() for x in span) else "no letters",
        "digits " + ("none" if not count else "1-8" if count < 9 else "9-11" if count < 12 else "12-15" if count < 16 else "16-19" if count < 20 else "more"),
    ]
    # How the digits are grouped tells phone numbers from dates, versions and amounts.
    if len(groups) < 7:
        features.append("groups " + " ".join(str(min(len(x), 9)) for x in groups))
    features.append(f"{min(len(groups), 7)} groups, {min(count, 20)} digits")
    features.append("starts with 0" if digits[:1] == "0" else "starts otherwise")
    features += [f"has {x}" for x in sorted({x for x in span if not x.isalnum()})]
    if 12 <= count <= 19:
        features.append("check digit right" if luhn(digits) else "check digit wrong")
    if re.fullmatch(r"[0-9]+(?:\.[0-9]+){3}", span):
        features.append("four bytes" if all(len(x) < 4 and int(x) < 256 for x in groups) else "four numbers")
    if re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\W\d_]{2,}", span):
        features.append("address")
    return features


@dataclass
class SegmentModel:
    """Weights of features for each kind of entity; other tokens weigh nothing."""

    kinds: tuple[str, ...]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def _segments(self, text: str) -> tuple[list[int], list[tuple[int, int, list[str]]]]:
        """Token edges, and the candidate entities as (first edge, last edge, features)."""
        tokens = TOKEN.findall(text)
        edges = np.concatenate([[0], np.cumsum([len(x) for x in tokens])]).astype(int).tolist()
        solid = [not x.isspace() for x in tokens]
        telling = [x[0].isdigit() or x == "@" for x in tokens]
        letters = [x[0].isalpha() for x in tokens]
        found = []
        for i in range(len(tokens)):
            told = spelled = at = False
            for j in range(i, min(i + LONGEST, len(tokens)) if solid[i] else i):
                if edges[j + 1] - edges[i] > LONGEST_CHARS:
                    break
                told, spelled, at = told or telling[j], spelled or letters[j], at or tokens[j] == "@"
                # Only addresses have letters.
                if solid[j] and told and (at or not spelled):
                    found.append((i, j + 1, segment_features(text, edges[i], edges[j + 1])))
        return edges, found

    def _scores(self, features: list[str]) -> np.ndarray:
        return sum((self.weights[x] for x in features if x in self.weights), np.zeros(len(self.kinds)))

    def decode(self, text: str) -> list[tuple[int, int, int]]:
        """(start, kind, end) of the entities in the best cut of the window."""
        edges, segments = self._segments(text)
        best = [(0.0, None)] + [(float("-inf"), None)] * (len(edges) - 1)
        by_start: dict[int, list] = {}
        for i, j, features in segments:
            scores = self._scores(features)
            kind = int(scores.argmax())
            by_start.setdefault(i, []).append((j, kind, float(scores[kind])))
        for i in range(len(edges) - 1):
            for j, kind, score in [(i + 1, -1, 0.0), *by_start.get(i, ())]:
                if best[i][0] + score > best[j][0]:
                    best[j] = (best[i][0] + score, (i, kind))
        found, j = [], len(edges) - 1
        while j:
            i, kind = best[j][1]
            if kind >= 0:
                found.append((edges[i], kind, edges[j]))
            j = i
        return found[::-1]

    def fit(self, examples: list[tuple[str, list[tuple[int, int, int]]]], steps: int = 40, rate: float = 0.5, decay: float = 0.002) -> SegmentModel:
        """Raise the likelihood of the examples' entities by gradient steps (forward and backward sums over all cuts)."""
        names: dict[str, int] = {}
        windows = []
        for text, entities in examples:
            edges, segments = self._segments(text)
            wanted = {(a, b): kind for a, kind, b in entities}
            if not segments:
                continue
            width = max(len(x) for *_, x in segments)
            ids = np.full((len(segments), width), -1)
            truth = np.zeros((len(segments), len(self.kinds)))
            for row, (i, j, features) in enumerate(segments):
                ids[row, :len(features)] = [names.setdefault(x, len(names)) for x in features]
                if (kind := wanted.get((edges[i], edges[j]))) is not None:
                    truth[row, kind] = 1
            windows.append((len(edges), [(i, j) for i, j, _ in segments], ids, truth))
        weights = np.zeros((len(names) + 1, len(self.kinds)))  # the last row belongs to no feature
        square = np.full_like(weights, 1e-6)
        for _ in range(steps):
            gradient = -decay * weights * len(windows)
            for size, spans, ids, truth in windows:
                scores = weights[ids].sum(axis=1)
                top = scores.max(axis=1)
                total = (top + np.log(np.exp(scores - top[:, None]).sum(axis=1))).tolist()
                chance = np.array(_chances(size, spans, total))[:, None] * np.exp(scores - np.array(total)[:, None])
                np.add.at(gradient, ids, (truth - chance)[:, None, :])
            gradient[-1] = 0
            square += gradient ** 2
            weights += rate * gradient / np.sqrt(square)
        self.weights = {name: weights[i] for name, i in names.items()}
        return self


def _add(a: float, b: float) -> float:
    low, high = min(a, b), max(a, b)
    return high if low == float("-inf") else high + log(1 + exp(low - high))


def _chances(size: int, spans: list[tuple[int, int]], scores: list[float]) -> list[float]:
    """Probability of each segment over all cuts of the window."""
    forward, backward = [0.0] + [float("-inf")] * (size - 1), [float("-inf")] * (size - 1) + [0.0]
    starts: dict[int, list] = {}
    for (i, j), score in zip(spans, scores):
        starts.setdefault(i, []).append((j, score))
    for i in range(size - 1):
        for j, score in [(i + 1, 0.0), *starts.get(i, ())]:
            forward[j] = _add(forward[j], forward[i] + score)
    for i in range(size - 2, -1, -1):
        for j, score in [(i + 1, 0.0), *starts.get(i, ())]:
            backward[i] = _add(backward[i], backward[j] + score)
    return [exp(forward[i] + score + backward[j] - forward[-1]) for (i, j), score in zip(spans, scores)]
