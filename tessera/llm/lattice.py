"""The probability of words under a subword vocabulary, summed over all ways to cut them into pieces."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

import numpy as np

#: Marks the start of a word in the vocabulary.
START = "▁"
#: Characters outside the vocabulary share one weight among all code points.
CODE_POINTS = 0x110000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str | None = None) -> tuple[list[str], np.ndarray]:
    """The pieces of a sentencepiece model and their scores, without control, unknown and byte entries."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    own = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [model.id_to_piece(i) for i in own], np.array([model.get_score(i) for i in own])


def _hashes(codes: np.ndarray, longest: int):
    """For every length up to ``longest``, the hashes of all stretches of that length; rows are equally long words."""
    codes = codes.astype("uint64") + np.uint64(1)
    current = np.zeros(codes.shape, "uint64")
    for length in range(1, min(longest, codes.shape[1]) + 1):
        n = codes.shape[1] - length + 1
        current = current[:, :n] * _FACTOR + codes[:, length - 1 :]
        yield length, current ^ (current >> np.uint64(29))


@dataclass(frozen=True)
class Lattice:
    """Log weights of the pieces; the last two are those of an unknown character and of the end of a word."""

    keys: np.ndarray
    order: np.ndarray
    likely: np.ndarray
    starts: np.ndarray
    longest: int
    weights: np.ndarray

    @classmethod
    def of(cls, pieces: list[str], scores: np.ndarray) -> Lattice:
        """Start from the vocabulary's own scores, which are ranks: the weight of a piece falls as one over its rank."""
        keys = np.zeros(len(pieces), "uint64")
        for i, piece in enumerate(pieces):
            codes = np.frombuffer(piece.encode("utf-32-le"), "<u4")[None]
            keys[i] = list(_hashes(codes, len(piece)))[-1][1][0, 0]
        order = np.argsort(keys)
        likely = np.zeros(1 << 22, "bool")
        likely[keys >> np.uint64(42)] = True
        starts = np.array([p.startswith(START) for p in pieces])
        rank = np.argsort(np.argsort(-scores, kind="stable"), kind="stable")
        plain = cls(keys[order], order, likely, starts, max(map(len, pieces)), np.zeros(0))
        return plain.reweighted(np.concatenate([1 / (10.0 + rank), [1e-4, 1.0]]))

    def reweighted(self, counts: np.ndarray) -> Lattice:
        """Weights from expected counts.  A word's first piece is drawn from the starting pieces, later ones from the rest and the end."""
        counts = counts + 1e-3
        first = np.append(self.starts, [False, False])
        share = np.where(first, counts / counts[first].sum(), counts / counts[~first].sum())
        return replace(self, weights=np.log(share))

    def _arcs(self, codes: np.ndarray):
        """By length, the piece and log weight of every stretch; missing pieces have weight minus infinity."""
        unknown = len(self.starts)
        for length, hashes in _hashes(codes, self.longest):
            piece = np.full(hashes.shape, unknown)
            at = np.flatnonzero(self.likely[(hashes >> np.uint64(42)).ravel()])
            found = np.minimum(np.searchsorted(self.keys, hashes.ravel()[at]), len(self.keys) - 1)
            same = self.keys[found] == hashes.ravel()[at]
            piece.ravel()[at[same]] = self.order[found[same]]
            none = self.weights[unknown] - np.log(CODE_POINTS) if length == 1 else -np.inf
            yield piece, np.where(piece == unknown, none, self.weights[piece])

    def score(self, words: list[str], counts: np.ndarray | None = None) -> np.ndarray:
        """Natural log probability of each word.  Given ``counts``, expected uses of the pieces are added to it."""
        out = np.zeros(len(words))
        lengths = np.fromiter(map(len, words), "int64", len(words))
        order = np.argsort(lengths, kind="stable")
        edges = np.flatnonzero(np.diff(lengths[order])) + 1
        for group in np.split(order, edges) if len(order) else []:
            size = max(1, (1 << 15) // (int(lengths[group[0]]) + 1))
            for first in range(0, len(group), size):
                rows = group[first : first + size]
                text = "".join(START + words[i] for i in rows)
                codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(rows), -1)
                out[rows] = self._forward(codes, counts)
        return out

    def _forward(self, codes: np.ndarray, counts: np.ndarray | None) -> np.ndarray:
        arcs, n = list(self._arcs(codes)), codes.shape[1]
        ahead = np.full((n + 1, len(codes)), -np.inf)
        ahead[0] = 0
        for end in range(1, n + 1):
            ahead[end] = _log_sum([ahead[end - k] + arcs[k - 1][1][:, end - k] for k in range(1, min(end, len(arcs)) + 1)])
        total = ahead[n] + self.weights[-1]
        if counts is not None:
            back = np.full((n + 1, len(codes)), -np.inf)
            back[n] = self.weights[-1]
            for start in range(n - 1, -1, -1):
                reach = range(1, min(n - start, len(arcs)) + 1)
                back[start] = _log_sum([back[start + k] + arcs[k - 1][1][:, start] for k in reach])
            for k, (piece, weight) in enumerate(arcs, 1):
                used = np.flatnonzero(weight > -np.inf)
                share = np.exp((ahead[: n - k + 1].T + weight + back[k:].T - total[:, None]).ravel()[used])
                counts += np.bincount(piece.ravel()[used], share, len(counts))
            counts[-1] += len(codes)
        return total


def _log_sum(terms: list[np.ndarray]) -> np.ndarray:
    stacked = np.stack(terms)
    most = stacked.max(axis=0)
    return most + np.log(np.exp(stacked - most).sum(axis=0))
