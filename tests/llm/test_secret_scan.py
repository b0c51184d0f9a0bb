"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake and grant no access."""

import base64
import hashlib
import re
import string
import uuid
from random import Random

from claimloom.llm.secret_scan import PLACEHOLDER, find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_spans(text: str) -> list[tuple]:
    """Compute reference spans by matching regexes without length limits, then filtering out short matches."""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts: list) -> list[list[tuple]]:
    return [
        list(map(tuple, row.secrets))
        for row in collect_sorted_by_id(find_secrets(create_documents_df(spark, texts)))
    ]


def test_pattern_based_spans_match_reference_implementation(spark):
    rng = Random(1)
    keywords = ["token", "PassWord", "api_key", "\u017fecret", "to\u212aen"]
    fragments = [
        *keywords,
        "=",
        ": ",
        " ",
        '"',
        "AKIA",
        "B7" * 3,
        "0a" * 8,
        "é\U0001f600",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    spans_per_text = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert spans_per_text == list(map(plain_spans, texts))
    assert {span[0] for spans in spans_per_text for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_strings_by_token_count(spark):
    rng = Random(2)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 60))
        )
        for _ in range(200)
    ]
    keys += [base64.b64encode(rng.randbytes(32)).decode() for _ in range(100)]
    spans_per_text = collect_secret_spans(
        spark, [f"\U0001f600 use {key}." for key in keys]
    )
    assert (
        sum(
            spans == [("random", 6, 6 + len(key))]
            for spans, key in zip(spans_per_text, keys, strict=True)
        )
        >= 294
    )


def test_digests_identifiers_and_long_words_are_not_flagged(spark):
    digest = hashlib.sha256(b"made up")
    non_secrets = [
        digest.hexdigest().upper(),
        "0x" + digest.hexdigest()[:40].upper(),
        "sha256-" + base64.b64encode(digest.digest()).decode(),
        f"orders/{uuid.UUID(bytes=digest.digest()[:16])}/items",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "12345678901234567890123456",
        "abstractSingletonProxyFactory",
        "src/main/xq_zv_kj/v2/ctx_mgr_impl",
        "Donaudampfschifffahrtsgesellschaft",
        "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
        "zq" * 40,
        generate_text(Random(3), 5000),
    ]
    assert collect_secret_spans(spark, non_secrets) == [[]] * len(non_secrets)


def test_detects_secret_at_end_of_very_long_text(spark):
    padding = "é " * 800_000 + "thequickbrownfox" * 100_000 + " "
    assert collect_secret_spans(spark, [f"{padding}passwd=made-up-value"]) == [
        [("assign", len(padding), len(padding) + 20)]
    ]


def test_preserves_edge_case_and_duplicate_rows(spark):
    edge_case_df = add_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS), "secrets"
    )
    assert [
        row.secrets for row in find_secrets(edge_case_df.union(edge_case_df)).collect()
    ] == [[]] * 2 * len(EDGE_CASE_TEXTS)
    assert collect_sorted_by_id(redact_secrets(edge_case_df)) == collect_sorted_by_id(
        edge_case_df
    )
    assert (
        find_secrets(edge_case_df.limit(0)).isEmpty()
        and redact_secrets(edge_case_df.limit(0)).isEmpty()
    )


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    texts = [f"é secret = '{'0f' * 20}' and AKIA{'EXAMPLE0' * 2}.", "token: short"]
    redacted_df = redact_secrets(create_documents_df(spark, texts))
    assert [row.text for row in collect_sorted_by_id(redacted_df)] == [
        f"é {PLACEHOLDER}' and {PLACEHOLDER}.",
        texts[1],
    ]
    assert [row.secrets for row in find_secrets(redacted_df).collect()] == [[], []]
