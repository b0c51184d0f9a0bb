"""Tests for the parsing, masking and banding column functions."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from claimloom.functions import bands, parsing
from claimloom.functions.masking import redacted_salt_column, mask_id
from tests.samples import SALT, create_df, hash_patient_id, setting


def apply_column_function(spark, function, values, data_type="string") -> dict:
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, spark):
    with setting(spark, "spark.sql.ansi.enabled", request.param):
        yield


def test_parse_date_accepts_only_valid_eight_digit_dates(spark, any_ansi_mode):
    valid = {
        "20240229": date(2024, 2, 29),
        "15821010": date(1582, 10, 10),
        "00010101": date(1, 1, 1),
    }
    invalid = [
        None,
        "",
        "20230229",
        "20241301",
        "2024011",
        "202401011",
        "2024-01-01",
        " 20240101",
        "20240101\n",
    ]
    expected = valid | dict.fromkeys([*invalid, "00000101", "٢٠٢٤٠١٠١"])
    assert apply_column_function(spark, parsing.parse_date, expected) == expected


def test_timestamp_parsing_is_strict_and_timezone_naive(spark, any_ansi_mode):
    dst_gap = {"2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30)}
    malformed = [
        None,
        "",
        "2026-03-08",
        "2026-03-08 02:30:00",
        "2026-03-08T02:30:00Z",
        "2026-03-08T02:30:00.5",
    ]
    out_of_range = ["2026-02-30T00:00:00", "2026-03-08T24:00:00", "2026-03-08T23:59:60"]
    expected = dst_gap | dict.fromkeys(malformed + out_of_range)
    assert apply_column_function(spark, parsing.parse_stamp, expected) == expected


@pytest.mark.parametrize(
    "text", ["2026-1-1T0:0:0", "2026-01-01", "2026-02-30T00:00:00"]
)
def test_validate_timestamp_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        parsing.validate_timestamp(text)


def test_parse_integer_allows_sign_and_surrounding_spaces(spark, any_ansi_mode):
    expected = {" 6 ": 6, "+11": 11, "-1": -1, "0012": 12, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(
        [None, "", " ", "12.0", "1e1", "\t6", "2147483648", "N/A"]
    )
    assert apply_column_function(spark, parsing.parse_integer, expected) == expected


def test_parse_money_rounds_to_cents_half_away_from_zero(spark, any_ansi_mode):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " 7 ": "7",
        "+.5": "0.5",
        "1.5E2": "150",
        "1e-99999999999": "0",
    }
    valid |= {
        "0e99999999999": "0",
        "9999999999999999.994": "9999999999999999.99",
        "0" * 50 + "1": "1",
    }
    invalid = [
        None,
        "",
        ".",
        "1,250.00",
        "$900",
        "NaN",
        "Infinity",
        "\t7",
        "9999999999999999.995",
        "1e99999999999",
    ]
    expected = {
        text: Decimal(amount) for text, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert apply_column_function(spark, parsing.parse_money, expected) == expected


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.sets(
        st.from_regex(
            r" ?[+-]?[0-9]{0,18}\.?[0-9]{0,6}([eE][+-]?[0-9]{1,2})? ?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_parse_money_matches_python_decimal(spark, texts):
    def round_to_cents(text: str) -> Decimal | None:
        if not re.match(r" ?[+-]?\.?\d", text) or abs(Decimal(text)) >= Decimal(
            "9999999999999999.995"
        ):
            return None
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)

    assert apply_column_function(spark, parsing.parse_money, texts) == {
        text: round_to_cents(text) for text in texts
    }


def test_clean_code_only_trims_spaces_and_uppercases(spark):
    expected = {
        " v5867 ": "V5867",
        "0031": "0031",
        "\t486": "\t486",
        "250.00": "250.00",
        " ": "",
        None: None,
    }
    assert apply_column_function(spark, parsing.clean_code, expected) == expected


def test_mask_id_hashes_without_normalizing(spark):
    expected = {
        raw_id: hash_patient_id(raw_id) for raw_id in ("AB", "ab", " AB", "", "é")
    } | {None: None}
    assert (
        apply_column_function(
            spark,
            lambda raw_id: mask_id(raw_id, redacted_salt_column(spark, SALT)),
            expected,
        )
        == expected
    )


def test_masking_rejects_empty_salt(spark):
    with pytest.raises(ValueError, match="salt"):
        redacted_salt_column(spark, "")


def test_unknown_ages_map_to_oldest_demographic_cell(spark):
    expected = {
        0: "0_34",
        34: "0_34",
        35: "35_44",
        64: "60_64",
        65: "65_69",
        94: "90_94",
    }
    expected |= dict.fromkeys([95, 130, -1, None], "95_GT")
    assert (
        apply_column_function(spark, bands.demographic_cell, expected, "int")
        == expected
    )


def test_model_age_bands_have_inclusive_upper_bounds(spark):
    expected = {
        1: "0_64",
        65: "0_64",
        66: "65_69",
        70: "65_69",
        71: "70_74",
        86: "85_plus",
        200: "85_plus",
    }
    expected |= dict.fromkeys([0, -1, 201, None], "none")
    assert (
        apply_column_function(spark, bands.model_age_band, expected, "int") == expected
    )


def test_score_at_threshold_maps_to_higher_risk_tier(spark):
    expected = {
        Decimal("0.999"): "Low",
        Decimal(1): "Medium",
        Decimal("1.999"): "Medium",
        Decimal(2): "High",
    }
    assert (
        apply_column_function(spark, bands.risk_tier, expected, "decimal(18,3)")
        == expected
    )
    with pytest.raises(ValueError):
        bands.risk_tier(lit(1), (Decimal(2), Decimal(1)))
