"""Fuzz tests comparing the page reader with Python's JSON parser on randomly corrupted synthetic pages."""

import json
from collections import Counter
from random import Random

import pytest

from claimloom.schemas import ARRIVAL
from claimloom.sources import pages
from tests.samples import create_df, collect_sorted_rows

FIELD_VALUES = [
    "",
    "007",
    ' a "b" \\ ',
    "é\u2028\U0001f3e5",
    "\n",
    "[{",
    20240131,
    -5,
    10**30,
    1.5,
    None,
    True,
    [1],
    {"a": {}},
]
FIELD_NAMES = ["CLM_ID", "CLM_ID", "clm_id", "", 'with "quotes"', "é"]
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def generate_page_body(rng: Random) -> str:
    def to_json(value: object) -> str:
        return json.dumps(
            value, ensure_ascii=rng.random() < 0.5 and "\U0001f3e5" not in str(value)
        )

    def generate_record() -> str:
        names = rng.choices(FIELD_NAMES, k=rng.randrange(4))
        return (
            "{"
            + ", ".join(
                f"{to_json(name)}: {to_json(rng.choice(FIELD_VALUES))}"
                for name in names
            )
            + "}"
        )

    records = [generate_record() for _ in range(rng.randrange(4))]
    body = rng.choice(
        ["\n".join(records), "\r\n".join(records), " [\n" + ",\n".join(records) + "\n]"]
    )
    offset = rng.randrange(len(body) + 1)
    injected_token = rng.choice(
        ['"', "\\", ",", ":", "[", "]", "{", "}", "\n", "\r", "\t", "0", "x", "/**/"]
    )
    return rng.choice(
        [
            body,
            body[:offset],
            body[:offset] + body[offset + 1 :],
            body[:offset] + injected_token + body[offset:],
        ]
    )


def parse_expected_records(body: str) -> list[dict]:
    def try_parse_json(text: str) -> object:
        try:
            return json.loads(text)
        except ValueError:
            return None

    if body.lstrip().startswith("["):
        items = try_parse_json(body) or []
        return items if all(isinstance(item, dict) for item in items) else []
    return [
        item for item in map(try_parse_json, body.split("\n")) if isinstance(item, dict)
    ]


@pytest.fixture(scope="module")
def bodies() -> list[str]:
    rng = Random(1)
    return [generate_page_body(rng) for _ in range(5000)]


@pytest.fixture
def landed(spark, bodies):
    rows = [(page_id, 1, body) for page_id, body in enumerate(bodies)]
    return create_df(spark, rows, "page_id bigint, pull_id bigint, body string")


def test_reads_valid_records_and_skips_malformed_records(landed, bodies):
    actual = collect_sorted_rows(
        pages.page_records(pages.parse_pages(landed)), "page_id", ARRIVAL, "clm_id"
    )
    expected = [
        (page_id, record.get("CLM_ID"))
        for page_id, body in enumerate(bodies)
        for record in parse_expected_records(body)
    ]
    assert [row[0] for row in actual] == [page_id for page_id, _ in expected]
    for (*_, text), (page_id, value) in zip(actual, expected, strict=True):
        assert value == (
            text if isinstance(value, str | None) else json.loads(text)
        ), bodies[page_id]


def test_rejects_lines_that_inject_end_of_document_marker(spark):
    injection_lines = [
        f'{{"CLM_ID":"1"}}]],"closed":{value}}} junk'
        for value in ("true", '"true"', '""')
    ]
    landed = create_df(
        spark,
        [(1, 1, "\n".join(injection_lines))],
        "page_id bigint, pull_id bigint, body string",
    )
    assert pages.page_records(pages.parse_pages(landed)).isEmpty()
    assert (
        collect_sorted_rows(pages.page_parse_errors(landed), "problem")
        == [("unreadable_line",)] * 3
    )


def test_schema_profile_uses_last_value_of_duplicate_keys(landed, bodies):
    records = [record for body in bodies for record in parse_expected_records(body)]
    fields = [field for record in records for field in record.items()]
    counts = Counter(
        (name, JSON_TYPES.get(type(value), "null")) for name, value in fields
    )
    profile = collect_sorted_rows(
        pages.schema_profile(landed),
        "field_name",
        "json_type",
        "record_count",
        "record_share",
    )
    assert profile == sorted(
        (*field, count, count / len(records)) for field, count in counts.items()
    )
