"""Small raw test tables made up mostly of edge-case values.

All data is synthetic, and the malformed JSON and CSV are intentional.
"""

import csv
import io
import json
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from claimloom import schemas
from claimloom.sources.lookups import LOOKUP_SCHEMAS
from tests.samples import create_arrow_table

SCHEMAS = {
    "inpatient_claims": schemas.FEED,
    "beneficiary_summary": schemas.ENROLLMENT,
    "bronze_pages": schemas.PAGES,
    "beneficiary_files": schemas.ENROLLMENT_FILES,
    "claim_export_files": schemas.EXPORT_FILES,
    "load_runs": schemas.LOAD_RUNS,
    **LOOKUP_SCHEMAS,
}

SKEWED_PATIENT_ID = "0" * 16
PATIENTS = [f"{number:016X}" for number in range(160, 260)]
EDGE_CASE_IDS = [
    None,
    "",
    "  ",
    "00000000000000a0",
    " 00000000000000A0",
    "é",
    "\U0001f3e5",
    "\uff5e",
]
EDGE_CASE_DATES = [
    None,
    "",
    "20230229",
    "20240229",
    "2024-01-05",
    " 20240105",
    "20240105\n",
]
EDGE_CASE_DATES += ["19000101", "15821010", "00010101", "99991231"]
EDGE_CASE_AMOUNTS = [None, "", " ", "N/A", "1,250.00", "$9", " 12.5 ", "\t7"]
EDGE_CASE_AMOUNTS += ["-0.004", "-0.005", "+.5", "7.", "1e3", "9" * 17]
EDGE_CASE_MONTHS = [None, "", " 6 ", "+11", "12.0", "13", "-1", "9" * 10]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2026-01-01T00:00:00",
    "2026-01-01T00:00:01",
    "2026-01-05 10:00:00",
    "2026-01-05T10:00:00Z",
    "2026-02-30T10:00:00",
    "2026-01-05T24:00:00",
    "2026-03-08T02:30:00",
    "2025-11-02T01:30:00",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    'a, "b"',
    "back\\slash\\",
    "two\nlines",
    "crlf\r\nend",
    "cr\rend",
]
EDGE_CASE_STRINGS += [
    "null",
    "N/A",
    '"',
    '""',
    "#1",
    '\0,"\0',
    " \t padded ",
    "ü" * 3000,
]
CATEGORIES = {
    "0031": 1,
    "031": 2,
    "25000": 3,
    "25001": 3,
    "V5867": 4,
    "E9500": 5,
    "4280": 6,
    "486": 7,
    "585": 8,
}
CATEGORIES |= {"1510": 9, "2860": 177, "7070": 178, "7071": 0}
EDGE_CASE_CODES = [
    None,
    "",
    " ",
    "v5867",
    " 25000 ",
    "\t4280",
    "486\u00a0",
    "250.00",
    "31",
    "99999",
    "...",
]
# Covers a chain that is not transitively closed, a category with two parents, a cycle, a self-loop and unscored parents.
HIERARCHY = [
    (1, 2),
    (2, 3),
    (3, 4),
    (177, 3),
    (5, 6),
    (6, 7),
    (7, 5),
    (9, 9),
    (178, 8),
    (4, 178),
]


def _maybe_edge_case(
    random: Random, edge_cases: list, default: object, probability: float = 0.15
) -> object:
    return random.choice(edge_cases) if random.random() < probability else default


def _make_claim(random: Random) -> dict:
    """Generate a claim with key skew: one patient gets a third of the claims, half of them with the same start date."""
    patient_id = _maybe_edge_case(
        random,
        [SKEWED_PATIENT_ID],
        _maybe_edge_case(random, EDGE_CASE_IDS, random.choice(PATIENTS), 0.08),
        1 / 3,
    )
    start = date(2022, 12, 1) + timedelta(random.randrange(1200))
    if patient_id == SKEWED_PATIENT_ID and random.random() < 0.5:
        start = date(2024, 12, 31)
    end = start + timedelta(random.choice([-31, -30, -1, 0, 0, 1, 2, 5, 40]))
    updated_at = datetime(2025, 12, 1) + timedelta(hours=random.randrange(24 * 45))
    claim_id = str(random.randrange(1500 if patient_id == SKEWED_PATIENT_ID else 25))
    return {
        "desynpuf_id": patient_id,
        "clm_id": _maybe_edge_case(random, EDGE_CASE_IDS, claim_id, 0.05),
        "clm_from_dt": _maybe_edge_case(random, EDGE_CASE_DATES, f"{start:%Y%m%d}"),
        "clm_thru_dt": _maybe_edge_case(random, EDGE_CASE_DATES, f"{end:%Y%m%d}"),
        "prvdr_num": random.choice([None, "", " ", "UNKNOWN", "H1", "h1", "H2"]),
        "clm_pmt_amt": _maybe_edge_case(
            random, EDGE_CASE_AMOUNTS, f"{random.uniform(-500, 9000):.3f}", 0.3
        ),
        "nch_prmry_pyr_clm_pd_amt": random.choice(EDGE_CASE_AMOUNTS),
        "clm_utlzn_day_cnt": _maybe_edge_case(random, EDGE_CASE_AMOUNTS, "3"),
        "clm_drg_cd": random.choice([None, "", "007"]),
        **{
            name: _maybe_edge_case(
                random, EDGE_CASE_CODES, random.choice(list(CATEGORIES)), 0.9
            )
            for name in schemas.CODE_COLUMNS
        },
        **dict.fromkeys(schemas.DIAGNOSIS_COLUMNS[random.choice([0, 1, 2, 3, 10]) :]),
        "clm_rmrk_txt": _maybe_edge_case(random, EDGE_CASE_STRINGS, ""),
        "updated_at": _maybe_edge_case(
            random, EDGE_CASE_TIMESTAMPS, updated_at.isoformat()
        ),
    }


def _make_feed(random: Random) -> list[dict]:
    sequence_numbers = [-(2**63), -1, 2**63 - 1, *random.sample(range(10**6), 1500)]
    records = [
        {"feed_seq": feed_seq, **_make_claim(random)} for feed_seq in sequence_numbers
    ]
    duplicated_record = {
        **records[3],
        "feed_seq": 150_000,
        "updated_at": "2026-01-03T00:00:00",
    }
    rows = records + random.choices(records, k=100) + [duplicated_record] * 60
    return random.sample(rows, len(rows))


def _make_beneficiary(random: Random, patient_id: str | None) -> dict:
    return dict.fromkeys(schemas.ENROLLMENT_FIELDS, "0") | {
        "desynpuf_id": patient_id,
        "bene_birth_dt": _maybe_edge_case(
            random, EDGE_CASE_DATES, f"{random.randrange(1925, 1995)}0701"
        ),
        "bene_sex_ident_cd": _maybe_edge_case(
            random, [None, "", "0", "F", "2 "], random.choice("12")
        ),
        "bene_smi_cvrage_tot_mons": _maybe_edge_case(
            random, EDGE_CASE_MONTHS, "12", 0.3
        ),
        "bene_county_cd": random.choice(
            [None, "", " 007 ", 'a, "b"', "back\\slash", "null"]
        ),
    }


def _make_enrollment(random: Random) -> list[dict]:
    patient_ids = [SKEWED_PATIENT_ID, *PATIENTS[5:], *EDGE_CASE_IDS[1:], "NO CLAIMS"]
    rows = [
        {**_make_beneficiary(random, patient_id), "file_year": year}
        for patient_id in patient_ids
        for year in (1900, 1901, 2023, 2024, 2025)
        if random.random() < 0.85
    ]
    return rows + random.choices(rows, k=20)


def _make_page_bodies(random: Random) -> list[str | None]:
    def make_record() -> dict:
        fields = {
            name if name == "updated_at" else name.upper(): value
            for name, value in _make_claim(random).items()
        }
        schema_drift = {
            "CLM_FROM_DT": 20240131,
            "clm_id": "other",
            "EXTRA": random.choice([{"a": 1}, [1], True, 1.5]),
        }
        non_empty_fields = {name: value for name, value in fields.items() if value}
        return _maybe_edge_case(
            random, [fields | schema_drift, non_empty_fields], fields, 0.4
        )

    def make_jsonl(count: int, line_ending: str = "\n") -> str:
        return "".join(
            json.dumps(make_record(), ensure_ascii=count % 2 == 0) + line_ending
            for _ in range(count)
        )

    def make_json_array(count: int) -> str:
        return json.dumps([make_record() for _ in range(count)], indent=2)

    valid_bodies = [
        make_jsonl(60),
        make_jsonl(5, "\r\n"),
        make_json_array(60),
        f" \r\n\t{make_json_array(3)}\n",
        "{}",
        "[{}]",
        "[]",
    ]
    blank_bodies = [None, "", " \n"]
    malformed_arrays = [
        make_json_array(4)[:-9],
        make_json_array(2) + " trailing",
        make_json_array(1) + make_json_array(1),
        "[{}, 1]",
        "[{}, null]",
        "[[{}]]",
    ]
    malformed_lines = [
        "Gateway timeout",
        "",
        "[{}]",
        "17",
        "null",
        "{} {}",
        "{},{}",
        "{'CLM_ID': '1'}",
        '{"CLM_ID": "1"',
    ]
    return [
        *valid_bodies,
        valid_bodies[0],
        *blank_bodies,
        *malformed_arrays,
        make_jsonl(2) + "\n".join(malformed_lines) + "\n" + make_jsonl(3)[:-20],
    ]


def _make_pages(random: Random) -> list[tuple]:
    ingestion_times = [datetime(2026, 1, 1), datetime(2026, 1, 2)]
    pages = [
        (
            page_id,
            page_id % 4,
            random.randrange(6),
            random.randrange(5),
            68,
            random.choice(ingestion_times),
            body,
        )
        for page_id, body in enumerate(_make_page_bodies(random))
    ]
    negative_id_pages = [
        (
            page_id,
            11,
            1,
            1,
            1,
            ingestion_times[0],
            '{"CLM_ID": "-", "DESYNPUF_ID": "-"}',
        )
        for page_id in (-5, -40)
    ]
    return [
        *pages,
        (100, 9, 1, 1, 1, ingestion_times[0], "{}"),
        (101, 10, 1, 0, 0, ingestion_times[0], "[]"),
        *negative_id_pages,
    ]


def _make_enrollment_files(random: Random) -> list[tuple]:
    def format_csv_field(value: str | None) -> str:
        needs_quotes = value is not None and (value == "" or "," in value)
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    header = ",".join(schemas.ENROLLMENT_FIELDS)
    lines = [
        ",".join(map(format_csv_field, _make_beneficiary(random, patient_id).values()))
        for patient_id in PATIENTS[:20] + EDGE_CASE_IDS
    ]
    valid_csv = "\n".join([header, *lines])
    quoted_header = ",".join(f'"{name.upper()}"' for name in schemas.ENROLLMENT_FIELDS)
    edge_case_lines = ["", lines[0], header, "," * 31, "a,b", lines[1] + ",", " "]
    files = [
        ("2024_a.csv", valid_csv),
        ("2024_a.csv", valid_csv),
        ("2025_b.csv", "\r\n".join(["", quoted_header, *lines[:3], *edge_case_lines])),
        ("0007_c.csv", valid_csv),
        ("2024.csv", valid_csv),
        ("x2024_d.csv", valid_csv),
        ("2023_e.csv", valid_csv.replace("bene_birth_dt", " bene_birth_dt")),
        ("2023_f.csv", valid_csv.replace("desynpuf_id,", "")),
        ("2023_g.csv", header),
        ("2023_h.csv", ""),
        ("2023_i.csv", None),
    ]
    return [(file_id, name, body) for file_id, (name, body) in enumerate(files)]


def _make_export_files(random: Random) -> list[tuple]:
    """Generate valid CSVs in several layouts, some with patient IDs in free text, and one invalid file per defect."""
    standard_columns = [name for name in schemas.CLAIM_FIELDS if name != "updated_at"]

    def make_csv(
        count: int,
        columns: list[str],
        format_header: Callable[[str], str] = str.upper,
        **dialect,
    ) -> str:
        buffer = io.StringIO(newline="")
        writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
        writer.writerow({name: format_header(name) for name in columns})
        for record in (_make_claim(random) for _ in range(count)):
            patient_id = record["desynpuf_id"]
            other_patient_id = random.choice(PATIENTS)
            id_mentions = [
                f"see {patient_id}/{patient_id}",
                f"é{other_patient_id.lower()}_{patient_id}",
                f"x{other_patient_id}",
                "F" * 16,
            ]
            writer.writerow(
                record
                | {
                    name: random.choice([*id_mentions, *EDGE_CASE_STRINGS])
                    for name in set(columns) - set(standard_columns)
                }
            )
        return buffer.getvalue()

    minimal_csv = make_csv(2, standard_columns[:4], lineterminator="\n")
    valid_bodies = [
        make_csv(120, [*standard_columns, "ward", "ward_2"], lineterminator="\n"),
        "\ufeff\r\n"
        + make_csv(
            60,
            [*reversed(standard_columns[:15]), "src.batch no"],
            str.lower,
            quoting=csv.QUOTE_ALL,
        ).rstrip("\r\n"),
        make_csv(60, ["a`b", *standard_columns])
        + "\r\n\r\nshort,0000000000000000,7\r\n",
        minimal_csv + '\n""\n',
    ]
    invalid_bodies = [
        None,
        "",
        "\n",
        "CLM_ID,DESYNPUF_ID",
        minimal_csv + '"open',
        minimal_csv + 'a"b"',
        minimal_csv + '"a"b',
        minimal_csv + "1,2,3,4,5",
    ]
    invalid_bodies += [
        minimal_csv.replace("CLM_FROM_DT", "clm_id"),
        minimal_csv.replace("CLM_ID", " CLM_ID"),
    ]
    timestamps = [
        datetime(2026, 1, 1),
        datetime(2026, 1, 1, 0, 0, 1),
        datetime(2025, 1, 1),
    ]
    return [
        (7 - n, f"export_{n}.csv", timestamps[n % 3], body)
        for n, body in enumerate([*valid_bodies, valid_bodies[0], *invalid_bodies])
    ]


def _make_load_runs(random: Random) -> list[tuple]:
    """Generate load runs aligned to the hour, like most claim timestamps. Some overlap or end before they start."""
    starts = [
        datetime(2025, 12, 3) + timedelta(hours=6 * random.randrange(150))
        for _ in range(70)
    ]
    ends = [
        _maybe_edge_case(
            random, [None], start + timedelta(hours=random.choice([-2, 0, 1, 6, 50]))
        )
        for start in starts
    ]
    statuses = [
        _maybe_edge_case(random, ["failed", "stopped", "SUCCESS"], "success")
        for _ in starts
    ]
    return list(zip(range(len(starts)), starts, ends, statuses, strict=True))


def _make_weights(random: Random) -> list[tuple]:
    demographic_factors = [
        f"{sex}{age_band}"
        for sex in "FM"
        for age_band in ("0_34", "45_54", "65_69", "70_74", "80_84", "95_GT")
    ]
    hcc_factors = [f"HCC{category}" for category in (1, 2, 3, 5, 7, 177, 178)]
    factors = [
        *demographic_factors,
        *hcc_factors,
        "NEF66",
        "NEM95_GT",
        "NEF70_74",
        "HCC03",
        "hcc4",
    ]
    return [
        (
            f"{model}_{factor}",
            Decimal(random.choice([-100, 0, 250, 500, 1000, 1337])) / 1000,
            model,
            factor,
        )
        for model in ("Community", "Institutional", "New_Enrollee", "community")
        for factor in factors
    ]


def generate_tables(seed: int = 1) -> dict[str, list]:
    """Generate the rows of each raw table, keyed by table name."""
    random = Random(seed)
    return {
        "inpatient_claims": _make_feed(random),
        "beneficiary_summary": _make_enrollment(random),
        "bronze_pages": _make_pages(random),
        "beneficiary_files": _make_enrollment_files(random),
        "load_runs": _make_load_runs(random),
        "icd9_crosswalk": list(CATEGORIES.items()),
        "hcc_hierarchy": HIERARCHY,
        "hcc_weights": _make_weights(random),
        "claim_export_files": _make_export_files(random),
    }


def write_tables(rows_by_table: dict[str, list], output_dir: Path) -> str:
    """Write the tables as Parquet in the layout the named queries expect and return the directory path."""
    for name, rows in rows_by_table.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
