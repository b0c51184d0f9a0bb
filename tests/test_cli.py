"""End-to-end CLI tests, from a CSV export to predictions, using synthetic input files."""

import json
import shlex
import shutil
from decimal import Decimal
from pathlib import Path

import pytest

from claimloom import schemas
from claimloom.cli import SALT_ENV_VAR, main
from claimloom.plans.index import named_queries
from claimloom.session import temporary_settings
from claimloom.sources.lake import Lake, silver_table
from claimloom.sources.salts import accepts_salt
from tests.samples import (
    SALT,
    list_data_files,
    hash_patient_id,
    person,
    collect_sorted_rows,
    write_files,
)

CLAIMS_EXPORT_CSV = """DESYNPUF_ID,CLM_ID,WARD,CLM_FROM_DT,CLM_THRU_DT,ICD9_DGNS_CD_1
P1,A,east,20240101,20240105,0031
P1,B,west,20240120,20240121,v10
P2,C,east,20240301,20240302,
,D,east,20240301,20240302,
"""
ENROLLMENT_CSV_ROWS = [
    ",".join(person(name).get(field, "") for field in schemas.ENROLLMENT_FIELDS)
    for name in ("P1", "P2")
]
INPUT_FILES = {
    "export.csv": CLAIMS_EXPORT_CSV,
    "enrollment/2024_people.csv": "\n".join(
        [",".join(schemas.ENROLLMENT_FIELDS), *ENROLLMENT_CSV_ROWS]
    ),
    "crosswalk.csv": "icd9_code,cc_category\n0031,1\nV10,2\n",
    "hierarchy.csv": "parent_hcc,excluded_hcc\n1,2\n",
    "weights.csv": "factor_code,weight,model_type,variable_code\nA,1.5,Community,HCC1\nB,0.5,Community,HCC2\n",
    "salt": f"{SALT}\n",
    "new_salt": "rotated\n",
}
SALT_ARGS = "--salt-file @/salt"
LOOKUP_ARGS = (
    "--crosswalk @/crosswalk.csv --hierarchy @/hierarchy.csv --weights @/weights.csv"
)
BRONZE_FEED_ARGS = "--feed @/bronze/claims --format json"
SOURCE_ARGS = f"--silver @/silver/claims --enrollment @/bronze/enrollment {SALT_ARGS}"
EXPECTED_SCORES = sorted(
    [(hash_patient_id("P1"), Decimal("1.5")), (hash_patient_id("P2"), 0)]
)


def run_command(folder: Path, command: str) -> int:
    """Run a CLI command with ``@`` replaced by ``folder`` and return its exit code."""
    return main([arg.replace("@", str(folder)) for arg in shlex.split(command)])


def assert_commands_succeed(folder: Path, *commands: str) -> None:
    assert [run_command(folder, command) for command in commands] == [0] * len(commands)


def read_risk_scores(spark, folder: Path) -> list[tuple]:
    return collect_sorted_rows(
        Lake(spark, str(folder)).gold["patient_risk_scores"].read(),
        "patient_id_hash",
        "raw_raf_score",
    )


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Path:
    folder = Path(write_files(tmp_path_factory.mktemp("lake"), INPUT_FILES))
    assert_commands_succeed(
        folder,
        "load-export --export @/export.csv --feed @/feed --first-stamp 2026-01-01T00:00:00",
        "load-delta --feed @/feed --bronze @/bronze/claims --marks @/marks",
        "load-enrollment --files @/enrollment --bronze @/bronze/enrollment",
        f"load-lookups {LOOKUP_ARGS} --lookups @/lookups",
        f"build-silver {BRONZE_FEED_ARGS} --silver @/silver/claims {SALT_ARGS}",
        f"build-gold {SOURCE_ARGS} --lookups @/lookups --gold @/gold",
    )
    return folder


@pytest.fixture
def folder(built, tmp_path) -> Path:
    return shutil.copytree(built, tmp_path / "lake")


def test_individual_jobs_score_export_and_preserve_extra_columns(spark, folder):
    assert_commands_succeed(
        folder,
        f"test-sources {SOURCE_ARGS}",
        "test-mart --gold @/gold",
        "register --lake @",
    )
    assert read_risk_scores(spark, folder) == EXPECTED_SCORES
    registered_df = spark.table("default.silver_claims")
    assert collect_sorted_rows(registered_df, "claim_id", "ward") == [
        ("A", "east"),
        ("B", "west"),
        ("C", "east"),
    ]


def test_sql_command_queries_silver_and_gold(spark, folder):
    statement = "SELECT claim_id FROM silver_claims JOIN patient_risk_scores USING (patient_id_hash)"
    assert_commands_succeed(
        folder,
        f"sql --lake @ --statement '{statement} WHERE raw_raf_score > 1' --save @/answer",
    )
    assert collect_sorted_rows(spark.read.parquet(str(folder / "answer"))) == [
        ("A",),
        ("B",),
    ]


def test_run_command_builds_all_layers(spark, folder):
    assert_commands_succeed(
        folder,
        f"run --lake @/other --run-id 1 {BRONZE_FEED_ARGS} --enrollment @/bronze/enrollment --lookups @/lookups {SALT_ARGS}",
    )
    assert read_risk_scores(spark, folder / "other") == EXPECTED_SCORES


def test_reprocessing_existing_records_leaves_scores_unchanged(spark, folder):
    merge_args = f"{BRONZE_FEED_ARGS} --silver @/silver/claims {SALT_ARGS}"
    assert_commands_succeed(
        folder,
        f"merge-silver {merge_args}",
        f"refresh-scores {merge_args} --lookups @/lookups --gold @/gold",
    )
    assert read_risk_scores(spark, folder) == EXPECTED_SCORES


@pytest.mark.parametrize(
    "command",
    [
        f"run --lake @ --run-id 1 {BRONZE_FEED_ARGS} --enrollment @/bronze/enrollment --lookups @/lookups",
        "run-export --lake @ --export @/export.csv",
        f"build-silver {BRONZE_FEED_ARGS} --silver @/silver/claims",
        f"merge-silver {BRONZE_FEED_ARGS} --silver @/silver/claims",
        "build-silver-from-pages --pages @/bronze/claims --silver @/silver/claims",
        "merge-silver-from-pages --pages @/bronze/claims --silver @/silver/claims",
        "build-gold --silver @/silver/claims --enrollment @/bronze/enrollment --lookups @/lookups --gold @/gold",
        "build-gold --silver @/silver/claims --enrollment @/bronze/enrollment --lookups @/lookups --gold @/new",
        f"refresh-scores {BRONZE_FEED_ARGS} --silver @/silver/claims --lookups @/lookups --gold @/gold",
        f"stream-records {BRONZE_FEED_ARGS} --progress @/progress --output @/silver/claims",
        f"stream-silver {BRONZE_FEED_ARGS} --progress @/progress --silver @/silver/claims",
        f"stream-alerts {BRONZE_FEED_ARGS} --progress @/progress --history @/silver/claims --output @/alerts",
        f"stream-scores {BRONZE_FEED_ARGS} --progress @/p --history @/h --lookups @/lookups --gold @/gold --output @/out",
        "test-leaks --lake @",
    ],
    ids=lambda command: command.split()[0],
)
def test_rejects_wrong_salt_before_writing(folder, command, caplog):
    files_before = list_data_files(folder)
    assert run_command(folder, f"{command} --salt-file @/new_salt") == 1
    assert "isn't the salt" in caplog.text and list_data_files(folder) == files_before


@pytest.mark.parametrize(
    "command",
    [
        f"run --lake @/new --run-id 1 --enrollment @/bronze/enrollment --lookups @/lookups {SALT_ARGS}",
        f"build-silver --silver @/new/silver/claims {SALT_ARGS}",
        f"stream-silver --progress @/progress --silver @/new/silver/claims {SALT_ARGS}",
        "stream-bronze --progress @/progress --bronze @/new/bronze",
    ],
    ids=lambda command: command.split()[0],
)
def test_ingests_vendor_json_lines_without_data_loss_and_rejects_files_without_keys(
    spark, folder, command
):
    base_record = {"DESYNPUF_ID": "P1", "CLM_ID": "A", "CLM_FROM_DT": 20240101}
    lines = [
        json.dumps(
            base_record | {"CLM_PMT_AMT": str(n), "ADMTNG_ICD9_DGNS_CD": f"00{n}"}
        )
        for n in range(4)
    ]
    write_files(
        folder,
        {
            "in/page_9.json": "\n".join(lines[:2]),
            "in/page_10.json": "\n".join(lines[2:]),
            "bad/a": '{"A": 1}',
        },
    )
    assert run_command(folder, f"{command} --feed @/bad --format json") == 1
    assert_commands_succeed(folder, f"{command} --feed @/in --format json")
    if command.startswith("stream-bronze"):
        assert_commands_succeed(
            folder,
            f"build-silver --feed @/new/bronze --format json --silver @/new/silver/claims {SALT_ARGS}",
        )
    silver_df = Lake(spark, str(folder / "new")).silver.read_all_columns()
    assert collect_sorted_rows(
        silver_df,
        "claim_id",
        "claim_year",
        "claim_payment_amount",
        "admtng_icd9_dgns_cd",
    ) == [("A", 2024, 3, "003")]


def test_excluded_fields_are_dropped_from_silver_and_logged(spark, folder, caplog):
    assert_commands_succeed(
        folder,
        f"build-silver {BRONZE_FEED_ARGS} --without-fields WARD --silver @/lean {SALT_ARGS}",
    )
    assert "ward" not in spark.read.parquet(str(folder / "lean")).columns
    assert "left out: ['ward']" in caplog.text


def test_later_pull_supersedes_earlier_pull_in_build_and_merge(spark, folder):
    def make_page(amount: int, **extra_fields: str) -> str:
        return json.dumps(
            [
                {
                    "DESYNPUF_ID": "P1",
                    "CLM_ID": "A",
                    "CLM_FROM_DT": "20240101",
                    "CLM_PMT_AMT": amount,
                    **extra_fields,
                }
            ]
        )

    def read_amounts(*extra_columns: str) -> list[tuple]:
        silver_df = silver_table(spark, str(folder / "paged")).read_all_columns()
        return collect_sorted_rows(
            silver_df.filter("claim_id = 'A'"), "claim_payment_amount", *extra_columns
        )

    write_files(
        folder / "pages",
        {
            "pull_9/claims_page_2.json": make_page(10),
            "pull_10/claims_page_1.json": make_page(99),
        },
    )
    write_files(
        folder / "fresh",
        {
            "pull_11/claims_page_1.json": make_page(
                7, NOTE="new", updated_at="2026-02-01T00:00:00"
            )
        },
    )
    assert_commands_succeed(
        folder, f"build-silver-from-pages --pages @/pages --silver @/paged {SALT_ARGS}"
    )
    assert read_amounts() == [(99,)]
    assert_commands_succeed(
        folder,
        *(
            f"merge-silver-from-pages --pages @/{pages_dir} --silver @/paged {SALT_ARGS}"
            for pages_dir in ("fresh", "pages")
        ),
    )
    assert_commands_succeed(
        folder, f"merge-silver {BRONZE_FEED_ARGS} --silver @/paged {SALT_ARGS}"
    )
    assert read_amounts("note") == [(7, "new")]
    assert spark.read.parquet(str(folder / "paged")).count() == 3


def test_leak_check_detects_raw_id_in_free_text_without_logging_it(folder, caplog):
    write_files(
        folder,
        {
            "leaky.csv": "DESYNPUF_ID,CLM_ID,NOTE\n00000000000000AB,A,call 00000000000000ab\n"
        },
    )
    assert_commands_succeed(
        folder,
        f"test-leaks --lake @ {SALT_ARGS}",
        f"run-export --lake @ --export @/leaky.csv {SALT_ARGS}",
    )
    assert_commands_succeed(folder, "compact-lake --lake @")
    assert run_command(folder, f"test-leaks --lake @ {SALT_ARGS}") == 1
    assert "'note': 1" in caplog.text and "00000000000000ab" not in caplog.text.lower()


def test_suppress_flags_applies_hierarchy_to_wide_flag_table(spark, folder):
    assert_commands_succeed(
        folder,
        "suppress-flags --flags @/gold/condition_flags --lookups @/lookups --max-category 3 --output @/out",
    )
    assert collect_sorted_rows(spark.read.parquet(str(folder / "out"))) == [
        (hash_patient_id("P1"), 2024, 1, 0, 0)
    ]


def test_model_trains_and_scores_with_empty_holdout_set(spark, folder):
    assert_commands_succeed(
        folder,
        "train --gold @/gold --model @/model --metrics @/metrics --trees 2",
        "score --gold @/gold --model @/model",
        """query --name readmission_feature_importance --data @ --parameters '{"model": "@/model"}' --save @/shares""",
    )
    metrics = json.loads((folder / "metrics" / "v000001.json").read_text())
    assert (
        metrics["n_train"],
        metrics["n_test"],
        metrics["roc_auc"],
        metrics["f1"],
    ) == (2, 0, None, None)
    assert (
        Lake(spark, str(folder)).gold["readmission_predictions"].read().dropna().count()
        == 2
    )
    assert spark.read.parquet(str(folder / "shares")).count() == 11


def test_salt_rotation_rekeys_every_table(spark, folder):
    assert_commands_succeed(
        folder, f"rotate-salt --lake @ {SALT_ARGS} --new-salt-file @/new_salt"
    )
    new_hashes = {
        (hash_patient_id("P1", "rotated"),),
        (hash_patient_id("P2", "rotated"),),
    }
    lake = Lake(spark, str(folder))
    tables = lake.masked_tables().values()
    assert all(
        accepts_salt(spark, "rotated", t.path) and not accepts_salt(spark, SALT, t.path)
        for t in tables
    )
    assert {
        row
        for table in tables
        for row in collect_sorted_rows(table.read(), "patient_id_hash")
    } == new_hashes


def test_valid_records_stream_to_silver_and_invalid_records_are_quarantined(
    spark, folder
):
    assert_commands_succeed(
        folder,
        f"stream-silver {BRONZE_FEED_ARGS} --progress @/progress --silver @/streamed {SALT_ARGS}",
        f"quarantine {BRONZE_FEED_ARGS} --output @/rejected {SALT_ARGS}",
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(folder / "streamed")), "claim_id"
    ) == [("A",), ("B",), ("C",)]
    assert collect_sorted_rows(
        spark.read.parquet(str(folder / "rejected")), "claim_id"
    ) == [("D",)]


def test_quality_stream_limits_state_store_partitions(spark, folder):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert_commands_succeed(
            folder,
            f"stream-quality {BRONZE_FEED_ARGS} --progress @/progress --output @/monitor",
        )
    assert len(list(folder.glob("progress/state/0/[0-9]*"))) == 4


def test_failed_check_exits_nonzero_after_running_all_checks(folder, capsys):
    header = ",".join(["file_id", *schemas.ENROLLMENT_FIELDS])
    write_files(
        folder, {"bronze/enrollment/year=2024/no_id.csv": f"{header}\n1{',' * 32}\n"}
    )
    assert run_command(folder, f"test-sources {SOURCE_ARGS}") == 1
    report = capsys.readouterr().out
    assert (report.count("false"), report.count("true")) == (2, 2)


def test_job_exits_when_salt_is_missing(folder, monkeypatch):
    monkeypatch.delenv(SALT_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match="salt"):
        run_command(folder, f"build-silver {BRONZE_FEED_ARGS} --silver @/unsalted")


def test_list_command_prints_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        named_queries()
    )
