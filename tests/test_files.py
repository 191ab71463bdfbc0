"""Tests for loading CSV exports and publishing dashboard extracts."""

import csv

import pytest
from pyspark.sql.functions import expr

from ferrocast.jobs.extracts import DashboardExtracts
from ferrocast.jobs.loads import load_indicator_exports, load_model_exports
from ferrocast.plans.dashboard import DASHBOARD
from ferrocast.sources.export_files import read_export_folder
from ferrocast.storage.files import SharedPath
from ferrocast.storage.layers import QUARANTINE
from ferrocast.storage.tables import Warehouse
from tests.compare import assert_same_rows, run_sql_definition
from tests.tables import write_export_files


def test_loading_export_folder_matches_loading_lines_table(
    spark, awkward_rows, awkward_dir, tmp_path
):
    folder = write_export_files(
        tmp_path / "exports", awkward_rows["sheet_export_lines"]
    )
    for job in (load_indicator_exports, load_model_exports):
        assert_same_rows(
            job(spark, "", str(tmp_path / "out"), folder),
            run_sql_definition(awkward_dir, job.__name__),
        )


def test_line_numbers_continue_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    line_counts = {"large.csv": 2000, "100% small+.csv": 3}
    for name, num_lines in line_counts.items():
        (tmp_path / name).write_bytes(
            "".join(f"{i}\r\n" for i in range(1, num_lines + 1)).encode()
        )
    expected = [
        (name, i, str(i))
        for name, num_lines in line_counts.items()
        for i in range(1, num_lines + 1)
    ]
    assert sorted(read_export_folder(spark, str(tmp_path)).collect()) == sorted(
        expected
    )


def test_rerun_loads_only_new_and_corrected_files(spark, tmp_path):
    folder = tmp_path / "exports"
    output_dir = str(tmp_path / "out")
    folder.mkdir()

    def load():
        loaded_df = load_model_exports(spark, "", output_dir, str(folder))
        quarantined_df = Warehouse(spark, output_dir).scan_model(
            QUARANTINE, "model_exports"
        )
        return sorted(row.location for row in loaded_df.collect()), sorted(
            quarantined_df.drop("line_text").collect()
        )

    # The malformed lines are synthetic test data.
    (folder / "models_a.csv").write_text(
        ',,,,,,\n"open,,,,,,\nAland,,,,,,\n\nshort,line\n'
    )
    (folder / "models_b.csv").write_text("too,narrow\nBland,1\n")
    bad_lines = [
        ("models_a.csv", *line)
        for line in [(2, "bad_quoting"), (4, "empty_line"), (5, "wrong_field_count")]
    ]
    assert load() == (
        ["Aland"],
        [
            *bad_lines,
            ("models_b.csv", 1, "bad_header"),
            ("models_b.csv", 2, "bad_header"),
        ],
    )

    (folder / "models_b.csv").write_text(",,,,,,\nBland,,,,,,\n")
    (folder / "models_c.csv").write_text(",,,,,,\nCland,,,,,,\n")
    assert load() == (["Aland", "Bland", "Cland"], bad_lines)


def test_extracts_are_sorted_per_region_and_stale_regions_are_removed(
    spark, awkward_dir, tmp_path
):
    dashboard_df = (
        spark.createDataFrame(run_sql_definition(awkward_dir, "global_steel_dashboard"))
        .select(*DASHBOARD)
        .repartition(3)
    )
    extracts = DashboardExtracts(SharedPath(spark, str(tmp_path / "extracts")))
    extracts.publish(dashboard_df)
    partition_dirs = [
        path for path in (tmp_path / "extracts").iterdir() if path.is_dir()
    ]
    assert len(partition_dirs) == dashboard_df.select("region").distinct().count()
    for partition_dir in partition_dirs:
        regions = set()
        for path in partition_dir.glob("*.csv"):
            with path.open(newline="", encoding="utf-8") as file:
                rows = list(csv.DictReader(file))
            regions |= {row["region"] for row in rows}
            assert rows == sorted(
                rows, key=lambda row: (row["country"], int(row["year"]))
            )
        assert len(regions) == 1

    asia_df = dashboard_df.where("region = 'Asia'")
    extracts.publish(asia_df)
    with pytest.raises(Exception, match="disk full"):
        extracts.publish(
            dashboard_df.withColumn(
                "year", expr("if(year < 2030, year, raise_error('disk full'))")
            )
        )
    assert [
        path.name for path in (tmp_path / "extracts").rglob("*") if path.is_dir()
    ] == ["extract=Asia"]
    assert_same_rows(extracts.read(), asia_df)
