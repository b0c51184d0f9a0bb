"""Tests for detecting raw patient ID leaks in masked tables. All IDs and remarks are synthetic."""

from unittest.mock import Mock

from claimloom.operators import leaks
from claimloom.schemas import PATIENT
from claimloom.session import stored
from tests.samples import SALT, create_df, hash_patient_id, collect_sorted_rows

OWN = "00000000000000AB"
OTHER = "00000000000000CD"
STRANGER = "FFFFFFFFFFFFFFFF"


def test_detects_leaks_without_materializing_all_known_ids(spark, monkeypatch):
    raw_ids = create_df(
        spark,
        [(None,), *((f"{i % 2000:016X}",) for i in range(4000))],
        "desynpuf_id string",
    )
    text_rows = [
        ("both", f"{OWN.lower()}/{OTHER} {OWN}", None),
        ("beside", "word", OTHER),
        ("unknown", STRANGER, f"x{OWN}"),
        ("halves", OWN[:8], OWN[8:]),
    ]
    schema = f"{PATIENT} string, claim_id string, remark string, `the.note` string"
    claims = create_df(
        spark, [(hash_patient_id(OWN), *row) for row in text_rows], schema
    )
    monkeypatch.setattr(leaks, "stored", stored_spy := Mock(wraps=stored))
    assert collect_sorted_rows(
        leaks.find_raw_id_leaks(claims, raw_ids, SALT).drop(PATIENT)
    ) == [
        ("beside", "the.note", 1, 1, False),
        ("both", "remark", 3, 2, True),
    ]
    assert max(call.args[0].count() for call in stored_spy.call_args_list) < 20
