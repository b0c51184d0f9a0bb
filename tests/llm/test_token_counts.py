"""Test token counts against encoding each text directly with the ``tokenizers`` library."""

import json
import re
import sys
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimloom.llm.pre_tokens import FAST_PATH_CHARS, PreTokenizer
from claimloom.llm.token_counts import count_tokens
from claimloom.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.samples import create_df, collect_sorted_rows

WORD_BPE_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = Random(1)
    fragments = [
        *filter(None, EDGE_CASE_TEXTS),
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "'S",
        "\u0301",
        "²½",
        "!'",
        "x" * 300,
    ]
    random_texts = ["".join(rng.choices(fragments, k=6)) for _ in range(300)]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(rng, 150_000, "bb"),
        *[generate_text(rng, 50)] * 3,
    ]


@pytest.mark.parametrize(
    ("file", "max_common"),
    [
        (WORD_BPE_FILE, 250_000),
        (WORD_BPE_FILE, 40),
        (WORD_BPE_FILE, 0),
        ("byte_bpe_50k.json", 400),
    ],
)
def test_counts_match_reference_tokenizer_regardless_of_broadcast_size(
    spark, texts, file, max_common
):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(file)))
    non_null_texts = [text or "" for text in texts]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in enumerate(non_null_texts)
    ]
    assert (
        collect_sorted_rows(
            count_tokens(
                create_documents_df(spark, texts).coalesce(2), file, max_common
            )
        )
        == expected
    )


def test_arrow_split_matches_reference_tokenizer_for_all_fast_path_chars(spark):
    characters = re.findall(
        f"[{FAST_PATH_CHARS}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    words = pa.array(
        [
            f"a{char}{char}1{char}'{char}.{other_char}"
            for char, other_char in zip(characters, reversed(characters), strict=True)
        ]
    )
    pre_tokenizer = PreTokenizer.load(spark, WORD_BPE_FILE)
    indices, pre_tokens = pre_tokenizer.split(words)
    assert pre_tokenizer.splits_at_spaces
    assert pre_tokens.take(indices.values).equals(
        pre_tokenizer._by_library(words).flatten()
    )


def test_sums_counts_by_doc_id_and_ignores_conflicting_columns(spark):
    documents_df = create_df(
        spark,
        [(1, "a b"), (1, "a b"), (None, "c"), (None, None)],
        "doc_id long, text string",
    )
    assert collect_sorted_rows(
        count_tokens(
            add_conflicting_columns(documents_df, "pre_token", "n_tokens"),
            WORD_BPE_FILE,
        )
    ) == [(None, 1, 1), (1, 6, 4)]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(create_documents_df(spark, []), WORD_BPE_FILE).isEmpty()


def test_rejects_tokenizer_with_bpe_dropout(spark, tmp_path):
    spec = json.loads(
        resolve_vocabulary_path(WORD_BPE_FILE).read_text(encoding="utf-8")
    )
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        PreTokenizer.load(spark, tmp_path / "random.json")
