"""Array-backed SentencePiece vocabulary for matching pieces in byte strings and decoding ids."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

from hearthline.llm.arrays import from_list_array
from hearthline.llm.words import to_utf8_bytes

_WHITESPACE_MARKER = "▁"


@dataclass(frozen=True)
class Trie:
    """A double-array trie. `node` transitions on `byte` to `child = base[node] + byte` if `parent[child] == node`."""

    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray  # id of the piece that ends at each node, or -1

    @classmethod
    def of(cls, pieces: dict[bytes, int]) -> "Trie":
        children: dict[bytes, set[int]] = {}
        for key in pieces:
            for length, byte in enumerate(key):
                children.setdefault(key[:length], set()).add(byte)
        size = (
            1
            + sum(
                max(next_bytes) - min(next_bytes) + 1
                for next_bytes in children.values()
            )
            + 256
        )
        base = np.zeros(size, np.int32)
        parent = np.full(size, -1, np.int32)
        piece_ids = np.full(size, -1, np.int32)
        nodes, next_free = {b"": 0}, 1
        for prefix, next_bytes in children.items():
            base[nodes[prefix]] = offset = next_free - min(next_bytes)
            next_free = offset + max(next_bytes) + 1
            for byte in next_bytes:
                nodes[prefix + bytes([byte])] = offset + byte
                parent[offset + byte] = nodes[prefix]
        piece_ids[[nodes[key] for key in pieces]] = list(pieces.values())
        return cls(base, parent, piece_ids)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (indices into `starts`, piece ids) for the matches of each length, up to `max_lengths` bytes."""
        active = np.arange(len(starts), dtype=np.int32)
        node = np.zeros(len(starts), np.int32)
        length = 0
        while len(active):
            child = self.base[node] + data.take(starts[active] + length, mode="clip")
            valid = np.flatnonzero(
                (self.parent[child] == node) & (max_lengths[active] > length)
            )
            active = active[valid]
            node = child[valid]
            length = length + 1
            piece_ids = self.piece[node]
            matched = np.flatnonzero(piece_ids >= 0)
            yield active[matched], piece_ids[matched]


@dataclass(frozen=True)
class PieceModel:
    """Pieces and their log-probabilities, with byte fallback for out-of-vocabulary characters."""

    spellings: pa.Array  # decoded bytes for each id; empty for control and unknown ids
    log_probs: np.ndarray
    byte_ids: np.ndarray
    is_character: np.ndarray  # whether each piece is exactly one character
    joinable: (
        np.ndarray
    )  # whether a byte pair can occur within a piece or character, indexed by 256 * first + second
    trie: Trie
    prefix: bytes  # prepended to every non-empty text

    @classmethod
    def of(
        cls,
        pieces: Sequence[str | int | None],
        log_probs: np.ndarray,
        prefix: str = " ",
    ) -> "PieceModel":
        """Build a model from pieces in id order: a str for text, an int for a single byte, or None for no output."""
        text_to_id = {
            piece.encode(): piece_id
            for piece_id, piece in enumerate(pieces)
            if isinstance(piece, str)
        }
        byte_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if isinstance(piece, int)
        }
        if len(byte_to_id) < 256:
            raise ValueError(
                "the model has no byte fallback, so it cannot encode every text without loss"
            )
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for pair in {pair for text in text_to_id for pair in zip(text, text[1:])}:
            joinable[pair] = True
        piece_bytes = [
            bytes([piece]) if isinstance(piece, int) else (piece or "").encode()
            for piece in pieces
        ]
        return cls(
            spellings=pa.array(piece_bytes, pa.large_binary()),
            log_probs=np.asarray(log_probs, np.float64),
            byte_ids=np.array([byte_to_id[byte] for byte in range(256)], np.int32),
            is_character=np.array(
                [isinstance(piece, str) and len(piece) == 1 for piece in pieces]
            ),
            joinable=joinable.ravel(),
            trie=Trie.of(text_to_id),
            prefix=prefix.encode(),
        )

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Read a `.model` file that has byte fallback and does not normalise text.

        A unigram model's scores are log-probabilities. A BPE model's are only merge ranks, so its pieces, which are
        numbered from common to rare, get probabilities by Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        probe = "A  ﬁ\t"
        normalised = model.normalize(probe).replace(_WHITESPACE_MARKER, " ")
        if not normalised.endswith(probe):
            raise ValueError(
                "the model normalises text, so its ids cannot be decoded to the original"
            )
        ids = range(model.get_piece_size())
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if np.array_equal(scores, np.rint(scores)):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        return cls.of(
            [_decode_piece(model, piece_id) for piece_id in ids],
            scores,
            normalised.removesuffix(probe),
        )

    def decode(self, piece_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes. A null list decodes to null; an invalid id raises an error."""
        ids, list_offsets = from_list_array(piece_ids)
        data, piece_offsets = to_utf8_bytes(self.spellings.take(ids))
        data, text_offsets = data.tobytes(), piece_offsets[list_offsets].tolist()
        texts = [
            data[start:end].removeprefix(self.prefix)
            for start, end in zip(text_offsets, text_offsets[1:])
        ]
        return pa.array(texts, pa.binary(), mask=np.asarray(piece_ids.is_null()))


def _decode_piece(model, piece_id: int) -> str | int | None:
    if (
        model.is_control(piece_id)
        or model.is_unknown(piece_id)
        or model.is_unused(piece_id)
    ):
        return None
    piece = model.id_to_piece(piece_id)
    return (
        int(piece[1:-1], 16)
        if model.is_byte(piece_id)
        else piece.replace(_WHITESPACE_MARKER, " ")
    )
