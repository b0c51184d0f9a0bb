"""Tests for reading source files and writing year-partitioned tables. All malformed files are synthetic."""

import csv
import json
import os
import shutil
from dataclasses import replace
from decimal import Decimal
from functools import partial

import pytest

from claimloom import schemas
from claimloom.jobs.enrollment_load import (
    load_enrollment,
    rejected_lines_folder,
    rejects_folder,
)
from claimloom.sources import enrollment, files, pages
from claimloom.sources.feed import read_feed
from claimloom.sources.landing import land_delivery
from claimloom.sources.lookups import read_lookup_csv, read_lookups, store_lookups
from claimloom.sources.year_table import YearTable
from tests import awkward
from tests.samples import (
    make_claim,
    list_data_files,
    create_enrollment_df,
    create_feed_df,
    create_df,
    person,
    collect_sorted_rows,
    setting,
    create_sample_lookups,
    write_files,
)
from tests.stops import run_with_crash_at_write

EDGE_CASE_CLAIMS = [
    make_claim(i, clm_rmrk_txt=text, clm_drg_cd="007")
    for i, text in enumerate(awkward.EDGE_CASE_STRINGS)
]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_feed_preserves_edge_case_strings(spark, tmp_path, line_end, quoting):
    with open(tmp_path / "claims.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(
            file,
            ["feed_seq", *schemas.CLAIM_FIELDS],
            lineterminator=line_end,
            quoting=quoting,
        )
        writer.writeheader()
        writer.writerows(EDGE_CASE_CLAIMS)
    assert collect_sorted_rows(
        read_feed(spark, str(tmp_path), "csv")
    ) == collect_sorted_rows(create_feed_df(spark, *EDGE_CASE_CLAIMS).fillna(""))


def test_bronze_preserves_values_and_distinguishes_null_from_empty_string(
    spark, tmp_path
):
    feed_df = create_feed_df(spark, *EDGE_CASE_CLAIMS)
    land_delivery(feed_df, str(tmp_path / "claims"), "first")
    assert collect_sorted_rows(
        read_feed(spark, str(tmp_path / "claims"), "json")
    ) == collect_sorted_rows(feed_df)

    enrollment_df = create_enrollment_df(
        spark, *(person(text or "", sex=text) for text in awkward.EDGE_CASE_STRINGS)
    )
    enrollment.bronze_enrollment_writer(enrollment_df).save(str(tmp_path / "people"))
    bronze_df = enrollment.read_bronze_enrollment(spark, str(tmp_path / "people"))
    assert collect_sorted_rows(
        bronze_df, *enrollment_df.columns
    ) == collect_sorted_rows(enrollment_df)


def test_bronze_enrollment_splits_large_partition_into_multiple_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(enrollment, "ROWS_PER_BRONZE_FILE", 2)
    enrollment_df = create_enrollment_df(
        spark, *(person(f"P{i}") for i in range(5))
    ).coalesce(1)
    enrollment.bronze_enrollment_writer(enrollment_df).save(str(tmp_path / "people"))
    bronze_df = enrollment.read_bronze_enrollment(spark, str(tmp_path / "people"))
    assert len(list_data_files(tmp_path / "people")) == 3
    assert collect_sorted_rows(
        bronze_df, *enrollment_df.columns
    ) == collect_sorted_rows(enrollment_df)


def test_jsonl_and_array_pages_parse_identically_and_report_error_locations(
    spark, tmp_path
):
    records = [
        {"CLM_ID": "1", "CLM_FROM_DT": 20240131, "WARD": "east"},
        {"CLM_ID": "", "clm_from_dt": "other field"},
    ]
    json_lines = "\r\n".join(map(json.dumps, records))
    json_array = json.dumps(records, indent=2)
    page_bodies = {
        1: json_lines,
        2: json_array,
        3: json_array[:-3],
        4: "Gateway timeout\n\n" + json_lines[:-3],
        5: " ",
    }
    pages_dir = write_files(
        tmp_path,
        {
            f"pull_7/claims_page_{page_id}.json": body
            for page_id, body in page_bodies.items()
        },
    )
    pages_df = pages.read_page_folder(spark, pages_dir)
    records_df = pages.page_records(pages.parse_pages(pages_df, extra_fields=["ward"]))
    first_record = ("1", "20240131", "east")
    second_record = ("", None, None)
    expected = [
        (1, *second_record),
        (1, *first_record),
        (2, *second_record),
        (2, *first_record),
        (4, *first_record),
    ]
    assert (
        collect_sorted_rows(records_df, "page_id", "clm_id", "clm_from_dt", "ward")
        == expected
    )
    assert collect_sorted_rows(pages.page_parse_errors(pages_df)) == [
        (3, 7, 1, "broken_array"),
        (4, 7, 1, "unreadable_line"),
        (4, 7, 4, "unreadable_line"),
        (5, 7, 1, "empty_page"),
    ]


def test_enrollment_files_load_once_when_split_across_tasks(spark, tmp_path, caplog):
    header = ",".join(schemas.ENROLLMENT_FIELDS).upper()
    lines = [f'{i:05d},"a, ""b""",""' + "," * 29 for i in range(300)]
    file_contents = {
        "2024_a.csv": "\r\n".join([header, *lines, "too,short"]),
        "no_year.csv": "\n".join([header, *lines]),
    }
    input_dir = write_files(tmp_path / "files", file_contents)
    bronze_dir = str(tmp_path / "bronze")

    def load_and_collect() -> list[tuple]:
        with setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
            loaded_df = load_enrollment(
                enrollment.read_enrollment_lines(spark, input_dir),
                bronze_dir,
                "loaded_enrollment",
            )
        return collect_sorted_rows(
            loaded_df, "file_year", "desynpuf_id", "bene_birth_dt", "bene_death_dt"
        )

    expected = [(2024, f"{i:05d}", 'a, "b"', None) for i in range(300)]
    assert load_and_collect() == expected
    assert "Refused 1 files and 1 further lines" in caplog.text
    assert collect_sorted_rows(
        spark.read.json(rejects_folder(bronze_dir)), "is_accepted", "bad_lines"
    ) == [(False, 0), (True, 1)]
    assert collect_sorted_rows(
        spark.read.json(rejected_lines_folder(bronze_dir)), "file_name", "line"
    ) == [("2024_a.csv", "too,short")]
    write_files(tmp_path / "files", {"2025_b.csv": f"{header}\n{lines[0]}\n"})
    assert load_and_collect() == [*expected, (2025, "00000", 'a, "b"', None)]
    assert files.list_names(spark, bronze_dir) == ["year=2024", "year=2025"]


def test_corrected_enrollment_file_replaces_only_its_own_rows(spark, tmp_path):
    def load_and_collect(**lines_by_file: list[str]) -> list[tuple]:
        file_contents = {
            f"2024_{name}.csv": "\n".join([",".join(schemas.ENROLLMENT_FIELDS), *lines])
            for name, lines in lines_by_file.items()
        }
        lines_df = enrollment.read_enrollment_lines(
            spark, write_files(tmp_path / "".join(lines_by_file), file_contents)
        ).coalesce(1)
        return collect_sorted_rows(
            load_enrollment(lines_df, str(tmp_path / "bronze"), "corrected_enrollment"),
            "desynpuf_id",
        )

    empty_fields = "," * 31
    assert load_and_collect(
        a=[f"P1{empty_fields}", f"wrong{empty_fields}", "P2,cut off"],
        b=[f"P3{empty_fields}"],
    ) == [("P1",), ("P3",), ("wrong",)]
    assert load_and_collect(a=[f"P1{empty_fields}", f"P2{empty_fields}"]) == [
        ("P1",),
        ("P2",),
        ("P3",),
    ]


@pytest.mark.parametrize("step", [3, 5])
def test_interrupted_enrollment_load_completes_on_rerun(spark, tmp_path, step):
    csv_content = ",".join(schemas.ENROLLMENT_FIELDS) + "\nP1" + "," * 31
    files_df = create_df(
        spark,
        [(1, "2024_a.csv", csv_content), (2, "2025_b.csv", csv_content)],
        schemas.ENROLLMENT_FILES,
    )
    load = partial(
        load_enrollment,
        enrollment.explode_file_lines(files_df),
        str(tmp_path),
        f"stopped_at_{step}",
    )
    assert run_with_crash_at_write(step, load)
    assert collect_sorted_rows(load(), "file_id", "file_year") == [(1, 2024), (2, 2025)]


def test_malformed_lookup_file_leaves_all_stored_lookups_unchanged(spark, tmp_path):
    file_contents = {
        "crosswalk.csv": "icd9_code,cc_category\n0031,2\n",
        "hierarchy.csv": "parent_hcc,excluded_hcc\n1,2\n",
        "weights.csv": "factor_code,weight,model_type,variable_code\r\nC2,0.125,Community,HCC2\r\n",
    }

    def load(overrides: dict[str, str]) -> None:
        write_files(tmp_path, file_contents | overrides)
        store_lookups(
            read_lookup_csv(spark, *(str(tmp_path / name) for name in file_contents)),
            str(tmp_path / "tables"),
        )

    load({})
    with pytest.raises(Exception, match="hierarchy.csv"):
        load(
            {
                "crosswalk.csv": "icd9_code,cc_category\n",
                "hierarchy.csv": "parent_hcc,excluded_hcc\n1,two\n",
            }
        )
    stored_rows = [
        collect_sorted_rows(df) for df in read_lookups(spark, str(tmp_path / "tables"))
    ]
    assert stored_rows == [
        [("0031", 2)],
        [(1, 2)],
        [("C2", Decimal("0.125"), "Community", "HCC2")],
    ]


def test_store_lookups_can_write_to_source_directory(spark, tmp_path):
    lookups = create_sample_lookups(spark)
    rewritten_lookups = store_lookups(
        store_lookups(lookups, str(tmp_path)), str(tmp_path)
    )
    assert [collect_sorted_rows(df) for df in rewritten_lookups] == [
        collect_sorted_rows(df) for df in lookups
    ]


@pytest.fixture
def table(spark, tmp_path) -> YearTable:
    table = YearTable(spark, str(tmp_path / "table"), "year", "year int, name string")
    table.append(create_df(spark, [(2023, "old"), (2024, "old")], table.schema))
    return table


def test_replace_years_leaves_other_partition_files_unchanged(spark, table):
    files_before = list_data_files(f"{table.path}/year=2023")
    table.replace_years(create_df(spark, [(2024, "new"), (2025, "new")], table.schema))
    assert collect_sorted_rows(table.read()) == [
        (2023, "old"),
        (2024, "new"),
        (2025, "new"),
    ]
    assert list_data_files(f"{table.path}/year=2023") == files_before


@pytest.mark.parametrize("rows", [[(2024, "new")], []])
def test_replace_all_clears_partitions_missing_from_input(spark, table, rows):
    table.replace_all(create_df(spark, rows, table.schema))
    assert collect_sorted_rows(table.read()) == rows


def test_failed_replace_all_preserves_existing_rows(spark, table):
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_all(
            spark.range(9).selectExpr(
                "2024 AS year", "string(raise_error('made-up failure')) AS name"
            )
        )
    assert collect_sorted_rows(table.read()) == [(2023, "old"), (2024, "old")]


def test_partition_lost_during_overwrite_is_restored_from_staging(
    spark, table, monkeypatch
):
    def delete_partition_and_fail(_table, _df):
        shutil.rmtree(f"{table.path}/year=2023")
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(YearTable, "_overwrite_years", delete_partition_and_fail)
        table.rewrite_years(
            table.read().selectExpr("year", "upper(name) AS name"), table.years()
        )
    table.finish_rewrites()
    assert collect_sorted_rows(table.read()) == [(2023, "OLD"), (2024, "OLD")]


def test_append_does_not_commit_temporary_files_from_killed_job(spark, table):
    orphaned_task_dir = f"{table.path}/_temporary/0/task_202601010000_0001_m_000000"
    create_df(spark, [(2024, "left over")], table.schema).write.partitionBy(
        "year"
    ).parquet(orphaned_task_dir)
    table.append(create_df(spark, [(2024, "new")], table.schema))
    assert collect_sorted_rows(table.read()) == [
        (2023, "old"),
        (2024, "new"),
        (2024, "old"),
    ]


def test_reregistering_discovers_new_partitions_and_rejects_different_location(
    spark, table, tmp_path
):
    table.register("by_year")
    table.append(create_df(spark, [(2025, "new")], table.schema))
    assert collect_sorted_rows(table.register("by_year"), "year") == [
        (2023,),
        (2024,),
        (2025,),
    ]
    other_table = YearTable(spark, str(tmp_path / "other"), "year", table.schema)
    other_table.append(table.read())
    with pytest.raises(ValueError, match="by_year"):
        other_table.register("by_year")


def test_register_accepts_relative_path(table):
    relative_path_table = replace(table, path=os.path.relpath(table.path))
    assert relative_path_table.register("by_relative_path").count() == 2


def test_write_json_atomic_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "new folder" / "note.json")
    files.write_json_atomic(spark, path, {"text": "é"})
    with pytest.raises(FileExistsError):
        files.write_json_atomic(spark, path, {})
    assert files.read_json(spark, path) == {"text": "é"}


def test_move_folder_completes_partial_move(spark, tmp_path):
    write_files(tmp_path, {"from/b": "", "from/c": "", "to/a": "", "to/b": ""})
    files.move_folder(spark, str(tmp_path / "from"), str(tmp_path / "to"))
    assert files.list_names(spark, str(tmp_path / "to")) == ["a", "b", "c"]
