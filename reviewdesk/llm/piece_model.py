"""Encoding with a SentencePiece BPE model, whole or in chunks that fit together.

A BPE encoding is one path through all ways to cut a text into pieces: the only one in which every two
neighbouring pieces are what the model makes of their joined text.  So with weight 0 for a
pair that fits and minus infinity for one that doesn't, it is the best path in max-plus algebra.
A chunk of a text is then a matrix: from each piece that may lie across its
beginning to each that may lie across its end.  Matrices of neighbouring chunks multiply, and once the
pieces across the cuts are known, each chunk finds its own part of the path.

No piece holds a space after another character, so a place where a space follows one is on every path.
Between the first and last such place of a chunk the library does the work.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import sentencepiece

SPACE = "▁"
NEVER = -np.inf
Piece = tuple[int, int]


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The max-plus product of two matrices."""
    return (a[:, :, None] + b[None]).max(axis=1)


class PieceModel:
    """A BPE model file with byte fallback and an identity normalizer."""

    KNOWN = 500_000

    def __init__(self, path: str) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        special = lambda i: self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)
        self.score = {self.library.id_to_piece(i): self.library.get_score(i) for i in range(size) if not special(i)}
        self.longest = max(map(len, self.score))
        self.fits = lru_cache(maxsize=1 << 18)(self._fits)
        self.known: dict[str, bytes] = {}

    # Whole texts

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian int32; each distinct word is encoded about once."""
        whole = {i for i, text in enumerate(texts) if "  " in text or text[:1] == " " or text[-1:] == " " or SPACE in text}
        words = [[] if i in whole or not text else text.split(" ") for i, text in enumerate(texts)]
        if len(self.known) > self.KNOWN:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            ids = self.library.encode(some, num_threads=1)
            data, start = np.array([x for own in ids for x in own], "<i4").tobytes(), 0
            for word, own in zip(some, ids):
                self.known[word] = data[start : start + 4 * len(own)]
                start += 4 * len(own)
        get = self.known.__getitem__
        alone = lambda text: np.array(self.library.encode(text), "<i4").tobytes()
        return [alone(text) if i in whole else b"".join(map(get, own)) for i, (text, own) in enumerate(zip(texts, words))]

    # Chunks; their text has a SPACE for each space, and one in front of all

    def _merge(self, text: str) -> list[str]:
        """The pieces of a short text: the best pair is joined, the first of equals, until none is left."""
        parts = list(text)
        while True:
            pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _fits(self, first: str, second: str) -> bool:
        return self._merge(first + second) == [first, second]

    def across(self, text: str, cut: int) -> list[Piece]:
        """The pieces (start, end) that begin before ``cut`` and end at or after it."""
        starts = range(max(0, cut - self.longest), cut)
        spans = [(a, b) for a in starts for b in range(cut, min(len(text), a + self.longest) + 1)]
        return [(a, b) for a, b in spans if b - a == 1 or text[a:b] in self.score]

    def _paths(self, text: str, seeds: dict[Piece, int], begin: int, end: int) -> dict[Piece, dict]:
        """Pieces reached from ``seeds``, whose numbers are bits: {piece: {piece before: bits}}, up to those across ``end``."""
        reached: dict[Piece, dict] = {piece: {None: bit} for piece, bit in seeds.items()}
        ending: dict[int, list[Piece]] = {}
        for piece in seeds:
            ending.setdefault(piece[1], []).append(piece)
        for at in range(begin, end):
            for before in ending.pop(at, []):
                bits = 0
                for own in reached[before].values():
                    bits |= own
                for stop in range(at + 1, min(len(text), at + self.longest) + 1):
                    piece = text[at:stop]
                    if (stop == at + 1 or piece in self.score) and (before[0] == before[1] or self.fits(text[slice(*before)], piece)):
                        if (at, stop) not in reached:
                            reached[at, stop] = {}
                            ending.setdefault(stop, []).append((at, stop))
                        reached[at, stop][before] = bits
        return reached

    @staticmethod
    def _stops(text: str, begin: int, end: int) -> tuple[int, int] | None:
        """The first and last place from ``begin`` to before ``end`` where a space follows another character."""
        stop = lambda i: text[i] == SPACE and i > 0 and text[i - 1] != SPACE
        first = next((i for i in range(begin, end) if stop(i)), None)
        return None if first is None else (first, next(i for i in range(end - 1, begin - 1, -1) if stop(i)))

    def _ends(self, text: str, end: int, last: bool) -> list[Piece | None]:
        return [None] if last else self.across(text, end)

    @staticmethod
    def _bits(found: dict[Piece, dict], piece: Piece | None, at: int) -> int:
        """From which seeds ``piece`` is reached; None stands for any piece that ends at ``at``."""
        bits = 0
        for own in [found.get(piece, {})] if piece else [v for k, v in found.items() if k[1] == at]:
            for more in own.values():
                bits |= more
        return bits

    def matrix(self, text: str, begin: int, end: int) -> np.ndarray:
        """0 from each piece across ``begin`` to each across ``end`` if a path joins them, else minus infinity."""
        seeds = self.across(text, begin) if begin else [(0, 0)]
        ends = self._ends(text, end, end == len(text))
        numbered = {piece: 1 << i for i, piece in enumerate(seeds)}
        stops = self._stops(text, begin, end)
        if stops is None:
            found = self._paths(text, numbered, begin, end)
            masks = [self._bits(found, piece, end) for piece in ends]
        else:
            first, last = stops
            entered = self._bits(self._paths(text, numbered, begin, first), None, first)
            found = self._paths(text, {(last, last): 1}, last, end)
            masks = [entered if self._bits(found, piece, end) else 0 for piece in ends]
        return np.array([[0.0 if mask >> i & 1 else NEVER for mask in masks] for i in range(len(seeds))])

    def _back(self, text: str, found: dict[Piece, dict], piece: Piece | None, at: int, bit: int) -> list[int]:
        """Ids on the path from the seed with ``bit`` to ``piece``, the seed left out."""
        if piece is None:
            piece = next(k for k, v in found.items() if k[1] == at and any(b & bit for b in v.values()))
        ids: list[int] = []
        while None not in found[piece] or not found[piece][None] & bit:
            ids[:0] = self.ids_of(text[slice(*piece)])
            piece = next(before for before, bits in found[piece].items() if bits & bit)
        return ids

    def ids_of(self, piece: str) -> list[int]:
        if piece in self.score:
            return [self.library.piece_to_id(piece)]
        return [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()]

    def path(self, text: str, begin: int, end: int, enter: int, leave: int) -> bytes:
        """Ids of the pieces that start in the chunk, on the path from state ``enter`` to state ``leave``."""
        seeds = self.across(text, begin) if begin else [(0, 0)]
        out = self._ends(text, end, end == len(text))[leave]
        stops = self._stops(text, begin, end)
        if stops is None:
            ids = self._back(text, self._paths(text, {seeds[enter]: 1}, begin, end), out, end, 1)
            return np.array(ids, "<i4").tobytes()
        first, last = stops
        head = self._back(text, self._paths(text, {seeds[enter]: 1}, begin, first), None, first, 1)
        tail = self._back(text, self._paths(text, {(last, last): 1}, last, end), out, end, 1)
        middle = self.encode([text[first + 1 : last].replace(SPACE, " ")])[0] if last > first else b""
        return np.array(head, "<i4").tobytes() + middle + np.array(tail, "<i4").tobytes()


def states_at_cuts(matrices: list[np.ndarray]) -> list[int]:
    """The state at each end of the chunks on the best path: forward by products, then back from the end."""
    forward = [np.zeros((1, 1))]
    for matrix in matrices:
        forward.append(times(forward[-1], matrix))
    if forward[-1].max() == NEVER:
        raise ValueError("no path through the chunks")
    states = [int(forward[-1][0].argmax())]
    for before, matrix in zip(forward[-2::-1], matrices[::-1]):
        states.append(int((before[0] + matrix[:, states[-1]]).argmax()))
    return states[::-1]
