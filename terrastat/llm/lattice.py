"""Likelihood of words over all their segmentations into the pieces of a vocabulary.

A word is a lattice: nodes between its bytes, an edge for every piece that fits.
A forward recursion in log space adds up the probabilities of all paths; with the
backward one it also tells how often each piece is used on average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import sentencepiece

_BASE = 0x9E3779B97F4A7C15
#: Bytes of words for which edges are laid out at once.
SLICE_BYTES = 200_000


def load_pieces(path: str) -> list[bytes]:
    """Pieces of a sentencepiece vocabulary, best score first; a blank marks the start of a word."""
    held = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [i for i in range(held.get_piece_size()) if not (held.is_control(i) or held.is_unknown(i) or held.is_unused(i))]
    pieces = []
    for i in sorted(usual, key=held.get_score, reverse=True):
        piece = held.id_to_piece(i)
        pieces.append(bytes([int(piece[3:5], 16)]) if held.is_byte(i) else piece.replace("▁", " ").encode())
    return pieces


class Lattice:
    """Pieces with natural-log probabilities; every single byte is a piece, so every word has a path."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray | None = None):
        fit = [p for p in dict.fromkeys(pieces) if p and b" " not in p[1:]]
        self.pieces = fit + [bytes([b]) for b in range(256) if bytes([b]) not in set(fit)]
        codes = np.array([_summed(np.frombuffer(p, np.uint8))[0][-1] for p in self.pieces], np.uint64)
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        self.marks = np.zeros(1 << 20, bool)  # first bits of the codes, to pass over most stretches
        self.marks[codes >> np.uint64(44)] = True
        self.lengths = sorted({len(p) for p in self.pieces})
        # The vocabulary lists its best pieces first: Zipf's law turns places into first weights.
        self.weigh(1 / np.arange(1, len(self.pieces) + 1) if weights is None else weights)

    def weigh(self, weights: np.ndarray) -> None:
        self.log = np.log(weights / weights.sum())

    def _edges(self, words: list[bytes]) -> Iterator[tuple]:
        """Slices of the words: their last nodes, and start, end, piece and depth of the edges."""
        start = 0
        while start < len(words):
            size, end = 0, start
            while end < len(words) and (end == start or size + len(words[end]) < SLICE_BYTES):
                size, end = size + len(words[end]) + 1, end + 1
            data = np.frombuffer(b"".join(b" " + w for w in words[start:end]), np.uint8)
            sizes = np.array([len(w) + 1 for w in words[start:end]])
            ends = np.cumsum(sizes)
            yield slice(start, end), ends - sizes, ends, *self._fitting(data, np.repeat(ends, sizes))
            start = end

    def _fitting(self, data: np.ndarray, word_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sums, place = _summed(data), np.arange(len(data))
        begins, ends, pieces = [], [], []
        for size in self.lengths:
            place = place[place + size <= word_end[place]]
            if not len(place):
                break
            codes = _stretches(sums, place, size)
            near = np.flatnonzero(self.marks[codes >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.codes, codes[near]), len(self.codes) - 1)
            fits = self.codes[at] == codes[near]
            begins.append(place[near[fits]])
            ends.append(begins[-1] + size)
            pieces.append(self.order[at[fits]])
        return np.concatenate(begins), np.concatenate(ends), np.concatenate(pieces)

    def _paths(self, starts, ends, near, far, weight, forward: bool) -> np.ndarray:
        """Log weight of all paths from each word's first node (or to its last one)."""
        # Node i of a word lies before byte i; the last node shares its number with the next word's
        # first, so nodes are numbered with one more for each word.
        nodes = np.full(int(ends[-1]) + len(ends), -np.inf)
        nodes[(starts if forward else ends) + np.arange(len(ends))] = 0
        word = np.searchsorted(ends, near if forward else far, side="right")
        source, target = near + word, far + word
        depth = target - (starts[word] + word) if forward else ends[word] + word - target
        order = np.lexsort((target, depth))
        source, target, weight, depth = source[order], target[order], weight[order], depth[order]
        first = np.flatnonzero(np.r_[True, target[1:] != target[:-1]])
        turns = np.flatnonzero(np.r_[True, np.diff(depth[first]) > 0, True])
        for a, b in zip(turns, turns[1:]):
            low, high = first[a], first[b] if b < len(first) else len(target)
            reached = nodes[source[low:high]] + weight[low:high]
            nodes[target[first[a:b]]] = np.logaddexp.reduceat(reached, first[a:b] - low)
        return nodes

    def log_likelihoods(self, words: list[bytes]) -> np.ndarray:
        """Natural-log probability of each word, over all its segmentations."""
        out = np.zeros(len(words))
        for part, starts, ends, begin, end, piece in self._edges(words):
            nodes = self._paths(starts, ends, begin, end, self.log[piece], True)
            out[part] = nodes[ends + np.arange(len(ends))]
        return out

    def usage(self, words: list[bytes], times: np.ndarray) -> np.ndarray:
        """How often a text with each word so many times uses each piece, on average over its segmentations."""
        used = np.zeros(len(self.pieces))
        for part, starts, ends, begin, end, piece in self._edges(words):
            weight = self.log[piece]
            before = self._paths(starts, ends, begin, end, weight, True)
            after = self._paths(starts, ends, end, begin, weight, False)
            word = np.searchsorted(ends, begin, side="right")
            whole = before[ends + np.arange(len(ends))]
            share = np.exp(before[begin + word] + weight + after[end + word] - whole[word])
            used += np.bincount(piece, share * times[part][word], len(used))
        return used


def _stretches(data: tuple[np.ndarray, np.ndarray], start: np.ndarray, size: int) -> np.ndarray:
    """64-bit codes of the stretches of ``size`` bytes from each start on."""
    return (data[0][start + size] - data[0][start]) * data[1][start]


def _summed(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of bytes times powers of a base, and what shifts a difference of sums to the first power."""
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(data), _BASE, np.uint64)])
    back = np.cumprod(np.r_[np.uint64(1), np.full(len(data), pow(_BASE, -1, 2**64), np.uint64)])
    return np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * powers[:-1])], back
