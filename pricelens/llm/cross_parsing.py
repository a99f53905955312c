"""Cross-parsing of text against labelled sample texts, one suffix automaton per language.

The greedy parse of a text cuts it into the longest phrases that occur in a
sample. The fewer phrases, the more alike the two are; ``phrases * log2(sample
length) / text length`` estimates the bits per character of coding the text with
the sample, which makes samples of different lengths comparable.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np

#: Codes of characters: no letter, a letter in no sample, then the letters of the samples.
GAP, OTHER = 0, 1
#: Texts are parsed in segments of this many letters, so that segments of many texts advance together.
SEGMENT = 2048


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``codes``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for c in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            to = moves[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                twin = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = twin
                while at >= 0 and moves[at].get(c) == to:
                    moves[at][c] = twin
                    at = link[at]
        last = new
    return moves


class CrossParser:
    """Bits per character of texts under each of several sample texts."""

    def __init__(self, samples: dict[str, str]) -> None:
        self.names = sorted(samples)
        found, counts = np.unique(np.frombuffer("".join(samples.values()).lower().encode("utf-32-le", "replace"), "<u4"), return_counts=True)
        is_letter = _letters()[found]
        alphabet = found[is_letter][np.argsort(-counts[is_letter], kind="stable")][:253]
        self.codes = np.where(_letters(), OTHER, GAP).astype(np.uint8)
        self.codes[alphabet] = np.arange(len(alphabet)) + 2
        # A table entry is the next state, already multiplied by the row length, plus 1 if a new phrase begins.
        self.row = 1 << max(1, int(len(alphabet) + 1).bit_length())
        self.starts, self.bits, offset = [], [], 0
        coded = [self._normalised([samples[name]])[0] for name in self.names]
        # An automaton has at most two states a code. Memory that isn't written to isn't taken.
        space = np.empty(sum(2 * len(codes) + 1 for codes in coded) * self.row, np.int32)
        for codes in coded:
            moves = suffix_automaton(codes.tolist())
            table = space[offset : offset + len(moves) * self.row].reshape(len(moves), self.row)
            table[:] = offset + 1
            for c, to in moves[0].items():
                table[:, c] = offset + to * self.row + 1
            for state, own in enumerate(moves[1:], 1):
                for c, to in own.items():
                    table[state, c] = offset + to * self.row
            self.starts.append(offset)
            self.bits.append(np.log2(max(2, len(codes))))
            offset += table.size
        self.table = space[:offset]

    def _normalised(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all texts in a row, with one gap for each run of other characters, and the length of each text."""
        lowered = [t.lower() for t in texts]
        codes = self.codes[np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), "<u4")]
        ends = np.cumsum([len(t) for t in lowered])
        letters = codes != GAP
        behind = np.concatenate([[False], letters])[:-1]
        # The end of one text says nothing about the start of the next.
        behind[ends[ends < len(codes)]] = False
        keep = letters | behind
        total = np.concatenate([[0], np.cumsum(keep)])
        return codes[keep], np.diff(total[np.concatenate([[0], ends])])

    def parse(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character (a row per text, a column per name) and the number of letters and gaps parsed."""
        codes, lengths = self._normalised(texts)
        pieces = -(-lengths // SEGMENT)
        text = np.repeat(np.arange(len(texts)), pieces)
        place = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = (np.cumsum(lengths) - lengths)[text] + place * SEGMENT
        size = np.minimum(SEGMENT, lengths[text] - place * SEGMENT)
        order = np.argsort(-size, kind="stable")
        text, start, size = text[order], start[order], size[order]
        longer = len(size) - np.searchsorted(size[::-1], np.arange(size[0] if len(size) else 0), side="right")
        at = np.repeat(np.array(self.starts, np.int32)[:, None], len(text), axis=1)
        phrases = np.zeros(at.shape, np.int32)
        mask = np.int32(~(self.row - 1))
        for step, n in enumerate(longer.tolist()):
            to = self.table[at[:, :n] + codes[start[:n] + step]]
            phrases[:, :n] += to & 1
            at[:, :n] = to & mask
        total = np.stack([np.bincount(text, weights=p, minlength=len(texts)) for p in phrases], axis=1) if self.names else np.zeros((len(texts), 0))
        return total * np.array(self.bits) / np.maximum(lengths, 1)[:, None], lengths

    def has_letter(self, text: str) -> bool:
        return bool((self.codes[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")] != GAP).any())
