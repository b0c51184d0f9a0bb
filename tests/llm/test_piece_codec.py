"""Parity tests for the rebuilt tokenizer and SentencePiece on full texts. Small models are hand-built, not trained."""

import struct
from dataclasses import replace
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from claimloom.llm import piece_model
from claimloom.llm.piece_codec import PieceCodec, decode_ids, encode_texts
from claimloom.llm.piece_model import BPE, UNIGRAM, PieceModel
from claimloom.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.samples import create_df

MODEL_FILE = "piece_bpe_32k.model"


def encode_protobuf_message(fields: dict[int, int | float | bytes]) -> bytes:
    """Serialize integer, float and bytes fields as a protobuf message."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(field_number: int, value: int | float | bytes) -> bytes:
        if isinstance(value, bytes):
            return (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
        if isinstance(value, float):
            return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        return encode_varint(field_number << 3) + encode_varint(value)

    return b"".join(encode_field(*entry) for entry in fields.items())


def build_sentencepiece_model(
    algorithm: int, byte_fallback: bool, dummy_prefix: bool, trim_whitespace: bool
) -> bytes:
    rng = Random(1)
    pieces = [
        ("<unk>", 0.0, piece_model.UNKNOWN),
        ("<s>", 0.0, piece_model.CONTROL),
        ("[x]", 0.0, piece_model.USER_DEFINED),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256)
        if byte_fallback
    ]
    normal_pieces = "▁ a b c é < s > 0 x 4 1 ab bc ▁a abc ▁ab éa a▁ a▁b".split()
    pieces += [(text, -rng.uniform(1, 9), piece_model.NORMAL) for text in normal_pieces]
    serialized_pieces = b"".join(
        encode_protobuf_message(
            {1: encode_protobuf_message({1: text.encode(), 2: score, 3: piece_type})}
        )
        for text, score, piece_type in pieces
    )
    return serialized_pieces + encode_protobuf_message(
        {
            2: encode_protobuf_message({3: algorithm, 35: byte_fallback}),
            3: encode_protobuf_message({3: dummy_prefix, 4: trim_whitespace}),
        }
    )


@pytest.fixture(scope="module")
def codec(spark) -> PieceCodec:
    return PieceCodec(spark, MODEL_FILE)


@pytest.fixture(scope="module")
def original() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(resolve_vocabulary_path(MODEL_FILE)))


def test_token_ids_match_sentencepiece_and_round_trip(spark, codec, original):
    rng = Random(2)
    fragments = [
        *filter(None, EDGE_CASE_TEXTS),
        "<s>",
        "<unk>",
        "<0x41>",
        "▁",
        "====",
        *(" " * n for n in (2, 3, 15, 17, 33)),
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("".join(rng.choices(fragments, k=5)) for _ in range(400)),
        generate_text(rng, 120_000, "bb"),
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, texts), "ids", "parity", "decoded"
    ).coalesce(2)
    rows = collect_sorted_by_id(decode_ids(encode_texts(documents_df, codec), codec))
    assert [row.ids for row in rows] == original.encode([text or "" for text in texts])
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert [row.round_trip for row in rows] == [
        "▁" not in (text or "") for text in texts
    ]
    assert all(
        row.parity and row.n_tokens == len(row.ids) and row["odd.name"] == "clash"
        for row in rows
    )


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    "rules", [(True, True, False), (False, True, True), (True, False, False)]
)
def test_rebuilt_model_variants_match_sentencepiece(spark, tmp_path, algorithm, rules):
    model_proto = build_sentencepiece_model(algorithm, *rules)
    rng = Random(3)
    (tmp_path / "small.model").write_bytes(model_proto)
    fragments = ["a", "b", "c", "é", " ", " ", "?", "中", "<s>", "<0x41>", "[x]"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(500)]
    small_codec = PieceCodec(spark, tmp_path / "small.model")
    processor = SentencePieceProcessor(model_proto=model_proto)
    encoded = small_codec.encode(pa.array(texts), verify=True)
    expected = processor.encode(texts)
    assert [(row["ids"], row["parity"]) for row in encoded.to_pylist()] == [
        (ids, True) for ids in expected
    ]
    assert small_codec.decode(encoded.field("ids")).to_pylist() == [
        processor.decode(ids) for ids in expected
    ]
    rebuilt_tokenizer = PieceModel.parse(model_proto).rebuild()
    assert [rebuilt_tokenizer.encode(text).ids for text in texts] == expected
    assert [rebuilt_tokenizer.decode(ids) for ids in expected if ids] == [
        processor.decode(ids) for ids in expected if ids
    ]


@pytest.mark.parametrize(
    ("rule", "trims"), [("nmt_nfkc", False), ("nmt_nfkc_cf", True)]
)
def test_charsmap_normalization_uses_longest_match(spark, tmp_path, rule, trims):
    normalizer_spec = encode_protobuf_message(
        {3: SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()}
    )
    model_proto = (
        build_sentencepiece_model(UNIGRAM, True, True, trims) + normalizer_spec
    )
    rng = Random(6)
    (tmp_path / "mapping.model").write_bytes(model_proto)
    special_chars = "\u0301\u0323\u1100\u1161\u11a8\uff76\uff9e\u200b\xa0\xa8"
    fragments = [
        *"abAé ﬁＡ①▁\t\r\n\0\x01",
        *special_chars,
        "[x]",
        "[X]",
        *filter(None, EDGE_CASE_TEXTS),
    ]
    texts = [
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(3000)),
    ]
    encoded = PieceCodec(spark, tmp_path / "mapping.model").encode(
        pa.array(texts), verify=True
    )
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert [(row["ids"], row["parity"]) for row in encoded.to_pylist()] == [
        (ids, True) for ids in expected
    ]


def test_parity_check_detects_incorrect_rebuild(spark, monkeypatch):
    model = PieceModel.parse(resolve_vocabulary_path(MODEL_FILE).read_bytes())
    corrupted_model = replace(
        model, pieces=[piece._replace(score=-piece.score) for piece in model.pieces]
    )
    monkeypatch.setattr(PieceModel, "parse", lambda _source: corrupted_model)
    encoded = PieceCodec(spark, MODEL_FILE).encode(
        pa.array(["a", generate_text(Random(4), 50)]), verify=True
    )
    assert encoded.field("parity").to_pylist() == [True, False]


def test_decode_matches_sentencepiece_and_returns_null_for_invalid_ids(
    spark, codec, original
):
    rng = Random(5)
    id_lists = [
        [rng.randrange(rng.choice([3, 300, 32_000])) for _ in range(rng.randrange(6))]
        for _ in range(500)
    ]
    ids_df = create_df(
        spark,
        enumerate([*id_lists, None, [5, None], [32_000], [-1]]),
        "doc_id long, ids array<int>",
    )
    assert [row.decoded for row in collect_sorted_by_id(decode_ids(ids_df, codec))] == [
        *map(original.decode, id_lists),
        *[None] * 4,
    ]


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        decode_ids(
            encode_texts(create_documents_df(spark, []), codec, verify=False), codec
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "source",
    [
        b"",
        b"not a model",
        build_sentencepiece_model(BPE, True, True, True)[:-3],
        build_sentencepiece_model(3, False, True, True),
    ],
    ids=len,
)
def test_rejects_invalid_or_unsupported_model(source):
    with pytest.raises(ValueError):
        PieceModel.parse(source)
