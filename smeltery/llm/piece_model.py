"""Parse SentencePiece BPE models and encode text using a prefix table.

A token sequence is the BPE encoding if and only if every pair of adjacent tokens is *compatible*,
meaning that running BPE on their concatenation returns the same two tokens. Each prefix of a text
therefore has a unique last token: the only match ending there that is compatible with the preceding
token (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import ahocorasick

SPACE_MARK = "▁"

# Enum values for the piece types and the BPE model type in the model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_MERGE_TYPE = 2

_PAIR_CACHE_SIZE = 2**17


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: pieces ordered by id, with their types and merge scores."""

    pieces: tuple[str, ...]
    kinds: tuple[int, ...]
    scores: tuple[float, ...]
    begin_id: int | None
    end_id: int | None
    adds_space: bool
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a ``.model`` file. The model must use byte fallback and no text normalisation."""
        fields = list(_fields(content))
        entries = [dict(_fields(value)) for number, value in fields if number == 1]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3)
        )
        pieces = tuple(entry[1].decode() for entry in entries)
        piece_types = tuple(entry.get(3, NORMAL) for entry in entries)
        requirements = {
            "the merge type": trainer.get(3) == _MERGE_TYPE,
            "byte fallback": trainer.get(35),
            "spaces before words": not trainer.get(24) and normalizer.get(5, True),
            "no normalisation": not normalizer.get(2) and not normalizer.get(4, True),
            "no user-defined or unused pieces": set(piece_types)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if missing := [name for name, is_met in requirements.items() if not is_met]:
            raise ValueError(f"only models with {', '.join(missing)} are supported")
        ids = {piece.encode(): piece_id for piece_id, piece in enumerate(pieces)}
        return cls(
            pieces,
            piece_types,
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            begin_id=ids.get(trainer.get(46, b"<s>")),
            end_id=ids.get(trainer.get(47, b"</s>")),
            adds_space=bool(normalizer.get(3, True)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        )

    def ids_of(self, piece_type: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the given piece type."""
        return {
            piece: i
            for i, piece in enumerate(self.pieces)
            if self.kinds[i] == piece_type
        }

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that a piece decodes to."""
        piece = self.pieces[piece_id]
        piece_type = self.kinds[piece_id]
        if piece_type == BYTE:
            return bytes([int(piece[1:-1], 16)])
        special_surfaces = {CONTROL: "", UNKNOWN: self.unknown_surface}
        return special_surfaces.get(piece_type, piece.replace(SPACE_MARK, " ")).encode()


class PrefixTableEncoder:
    """A BPE encoder that runs in time linear in the input length."""

    def __init__(self, model: PieceModel):
        self._ids = model.ids_of(NORMAL)
        self._scores = {piece: model.scores[i] for piece, i in self._ids.items()}
        self._byte_ids = {model.surface(i)[0]: i for i in model.ids_of(BYTE).values()}
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._history = lru_cache(None)(self._trace_merges)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._test_pair)

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` as token ids, without adding a leading space or an EOS token."""
        text = text.replace(" ", SPACE_MARK)
        is_compatible = self._compatible
        # The last token of each prefix, or empty if it ends in an out-of-vocabulary character.
        last_tokens = [""] * (len(text) + 1)
        for pos, piece in self._automaton.iter(text):
            end = pos + 1
            if not last_tokens[end] and is_compatible(
                last_tokens[end - len(piece)], piece
            ):
                last_tokens[end] = piece

        ids, end = [], len(text)
        while end:
            if piece := last_tokens[end]:
                ids.append(self._ids[piece])
            else:
                ids += [
                    self._byte_ids[byte] for byte in reversed(text[end - 1].encode())
                ]
            end -= len(piece) or 1
        return ids[::-1]

    def _trace_merges(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each BPE step on ``piece``."""
        symbols, steps = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return steps
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def _test_pair(self, left: str, right: str) -> bool:
        """Check whether two pieces are compatible by replaying their merges.

        They are incompatible if a merge across their boundary ever takes priority. The
        highest-scoring pair merges first, with ties going to the leftmost.
        """
        right_steps = self._history(right)
        is_reachable = right_steps[-1][0] == right
        if not (left and is_reachable):
            return is_reachable
        left_steps, i, j = self._history(left), 0, 0
        while True:
            (_, left_edge, left_score), (right_edge, _, right_score) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self._scores.get(left_edge + right_edge, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value, shift = 0, 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            pos += size
            yield field_number, message[pos - size : pos]
