"""Parse a SentencePiece model file and rebuild it from ``tokenizers`` components."""

import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from claimloom.llm.character_map import CharacterMap

METASPACE = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Appending this message to a model file clears the normalizer's character map (field 2) and disables the
# dummy prefix (3) and extra whitespace removal (4), because later protobuf fields override earlier ones.
NO_NORMALIZATION_SPEC = bytes([3 << 3 | 2, 6, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0])


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while offset < len(data):
        value |= (data[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if data[offset - 1] < 0x80:
            return value, offset
    raise ValueError("the model file ends inside a number")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError(
                    "the model file is cut off, or isn't a protocol buffer"
                )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings of a SentencePiece model. A piece's ID is its index in ``pieces``."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_dummy_prefix: bool
    removes_extra_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> "PieceModel":
        """Parse a serialized model. Only unigram and BPE models that mark spaces as a piece prefix are accepted."""
        model_fields = list(_fields(data))
        trainer, normalizer = (
            dict(
                _fields(b"".join(part for n, part in model_fields if n == field_number))
            )
            for field_number in (2, 3)
        )
        entries = [
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == 1
        ]
        algorithm = trainer.get(3, UNIGRAM)
        whitespace_as_suffix = trainer.get(24)
        escapes_spaces = normalizer.get(5, 1)
        if (
            not entries
            or algorithm not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or not escapes_spaces
        ):
            raise ValueError(
                "only unigram and BPE models that mark the start of a word can be rebuilt"
            )
        return cls(
            pieces=[
                Piece(
                    e[1].decode(),
                    *struct.unpack("<f", e.get(2, bytes(4))),
                    e.get(3, NORMAL),
                )
                for e in entries
            ],
            algorithm=algorithm,
            byte_fallback=bool(trainer.get(35)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(2, b""),
            adds_dummy_prefix=bool(normalizer.get(3, 1)),
            removes_extra_spaces=bool(normalizer.get(4, 1)),
        )

    def texts_of(self, *kinds: int) -> list[str]:
        return [piece.text for piece in self.pieces if piece.kind in kinds]

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes (surface form) for each token ID."""
        overrides = {UNKNOWN: self.unknown_surface, CONTROL: ""}
        return [
            (
                bytes([int(text[1:-1], 16)])
                if kind == BYTE
                else overrides.get(kind, text.replace(METASPACE, " ")).encode()
            )
            for text, _, kind in self.pieces
        ]

    def _spacing(self) -> normalizers.Normalizer:
        steps = []
        if self.removes_extra_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {METASPACE}]+\z|(?<= ) +"), "")
            )
        if self.adds_dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def normalizer(self) -> Callable[[str], str]:
        """Return a function that applies all normalization steps that precede metaspace replacement."""
        char_map = CharacterMap(self.character_map, self.texts_of(USER_DEFINED))
        space_normalizer = self._spacing()
        # Text that normalizes to an empty string keeps its dummy prefix, unless whitespace removal strips that too.
        empty_fallback = (
            " " if self.adds_dummy_prefix and not self.removes_extra_spaces else ""
        )
        return lambda text: text and (
            space_normalizer.normalize_str(char_map.apply(text)) or empty_fallback
        )

    def _unigram(self, tokens: list[str], unk_id: int) -> models.Model:
        """Build a unigram model, scored so user-defined pieces take priority and byte pieces never match literally."""
        normal_scores = [piece.score for piece in self.pieces if piece.kind == NORMAL]
        score_overrides = {
            USER_DEFINED: max(0.0, *normal_scores),
            BYTE: len("<0x00>") * min(-1.0, *normal_scores) - 1,
        }
        scores = [score_overrides.get(piece.kind, piece.score) for piece in self.pieces]
        return models.Unigram(
            list(zip(tokens, scores, strict=True)), unk_id, self.byte_fallback
        )

    def _byte_pairs(self, tokens: list[str], unk_id: int) -> models.Model:
        """Build a BPE model that merges any two pieces whose concatenation is also a piece, highest score first.

        SentencePiece breaks score ties by merging the leftmost pair, so a run of spaces merges left to right.
        Ranking the longer left piece first reproduces that behavior.
        """
        normal_pieces = set(self.texts_of(NORMAL))
        ranked_merges = sorted(
            (-score, -split_pos, text[:split_pos], text[split_pos:])
            for text, score, kind in self.pieces
            for split_pos in range(1, len(text))
            if kind == NORMAL
            and text[:split_pos] in normal_pieces
            and text[split_pos:] in normal_pieces
        )
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            [(left, right) for _, _, left, right in ranked_merges],
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=bool(self.texts_of(USER_DEFINED)),
        )

    def rebuild(self, normalizing: bool = True) -> Tokenizer:
        """Build a tokenizer that produces this model's token IDs and can be saved and used without SentencePiece.

        With ``normalizing=False``, input must already be processed by ``normalizer``. Only that mode is exact for
        models with a character map, because ``tokenizers`` applies the map differently to combining marks.
        """
        # Normalized text contains no spaces, so a leading space prevents these tokens from matching input text.
        tokens = [
            f" {text}" if kind in (UNKNOWN, CONTROL, UNUSED) else text
            for text, _, kind in self.pieces
        ]
        unk_id = [piece.kind for piece in self.pieces].index(UNKNOWN)
        tokenizer = Tokenizer(
            (self._unigram if self.algorithm == UNIGRAM else self._byte_pairs)(
                tokens, unk_id
            )
        )
        metaspace_step = normalizers.Replace(" ", METASPACE)
        char_map_steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        tokenizer.normalizer = (
            normalizers.Sequence([*char_map_steps, self._spacing(), metaspace_step])
            if normalizing
            else metaspace_step
        )
        if self.algorithm == BPE and (
            symbols := sorted(self.texts_of(USER_DEFINED), key=len, reverse=True)
        ):
            # Text between user-defined symbols is also looked up as a whole token, so it must not match a byte piece.
            patterns = "|".join(map(re.escape, symbols)), r"\A<(?=0x[0-9A-F]{2}>\z)"
            splits = [
                pre_tokenizers.Split(Regex(pattern), "isolated") for pattern in patterns
            ]
            tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splits)
        steps = [
            decoders.Replace(tokens[unk_id], self.unknown_surface),
            decoders.Replace(METASPACE, " "),
        ]
        steps += [decoders.ByteFallback(), decoders.Fuse()]
        if self.adds_dummy_prefix:
            steps.append(decoders.Strip(" ", 1, 0))
        tokenizer.decoder = decoders.Sequence(steps)
        return tokenizer
