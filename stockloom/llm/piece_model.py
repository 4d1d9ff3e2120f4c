"""Load a SentencePiece vocabulary from its ``.model`` file."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from os import PathLike
from pathlib import Path

WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _MARK_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with word boundary markers replaced by spaces.

    ``surfaces`` holds the decoded bytes for each token id.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    surfaces: list[bytes]
    is_bpe: bool
    marks_first_word: bool


def load_piece_model(path: str | PathLike) -> PieceModel:
    """Load a lossless BPE or unigram model, i.e. one with byte fallback and no normalisation.

    Raises ``ValueError`` for any other model, or if the model has user-defined pieces.
    """
    model = _parse_protobuf_fields(Path(path).read_bytes())
    trainer, normalizer = (
        _parse_singular_fields(b"".join(model[field]))
        for field in (_TRAINER, _NORMALIZER)
    )
    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for piece_id, piece in enumerate(map(_parse_singular_fields, model[_PIECES])):
        text = piece[_TEXT].decode().replace(WORD_BOUNDARY_MARKER, " ")
        piece_type = piece.get(_KIND, _NORMAL)
        if piece_type == _NORMAL:
            ids[text], scores[text] = (
                piece_id,
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0],
            )
            surfaces.append(text.encode())
        elif piece_type == _BYTE:
            surfaces.append(bytes.fromhex(text[3:5]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif piece_type in (_UNKNOWN, _CONTROL):
            surfaces.append(UNKNOWN_TEXT.encode() if piece_type == _UNKNOWN else b"")
        else:
            raise ValueError(f"{path} has user-defined or unused pieces")

    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE) or trainer.get(_MARK_AS_SUFFIX):
        raise ValueError(
            f"{path} is no BPE or unigram model that marks the start of words"
        )
    if (
        len(byte_ids) < 256
        or normalizer.get(_CHARACTER_MAP)
        or normalizer.get(_SQUEEZE_SPACES, 1)
    ):
        raise ValueError(f"{path} normalises text or has no byte fallback")
    add_dummy_prefix = bool(normalizer.get(_DUMMY_PREFIX, 1))
    return PieceModel(
        ids, scores, byte_ids, surfaces, model_type == _BPE, add_dummy_prefix
    )


def _parse_singular_fields(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(message).items()
    }


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, else raw bytes."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    fields = defaultdict(list)
    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields
