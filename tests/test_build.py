"""What a build does when things go wrong, when it runs again and when its inputs change."""

from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from ferrocast.jobs.build import TABLES, Build, full_build, resume_build
from ferrocast.jobs.extracts import publish_dashboard_extracts
from ferrocast.jobs.refresh import (
    apply_edits,
    rebuild_after_overrides,
    rebuild_after_releases,
)
from ferrocast.jobs.threads import run_concurrently
from ferrocast.operators.projections import SchemaError
from ferrocast.quality.countries import invalid_model_params, model_route_diagnosis
from ferrocast.quality.forecast import build_expectations
from ferrocast.reports.compound_growth import forecast_cagr_check
from ferrocast.reports.markets import country_year_facts
from ferrocast.settings import Settings
from tests.compare import assert_same_rows, run_sql_definition
from tests.tables import arrow_table, day, series, write_tables


class FailsInSplit(Build):
    """A build whose tasks fail while they write the furnace split."""

    def plan(self, name, stored=()):
        rows = super().plan(name, stored)
        broken = expr("if(year < 2030, year, raise_error('disk full'))")
        return rows.withColumn("year", broken) if name == "bof_eaf_forecast" else rows


def count_versions(build):
    return [build.table(name).history.count() for name in TABLES]


def test_a_failed_build_is_resumed_and_a_later_failure_keeps_its_tables(
    spark, small_dir, tmp_path
):
    failing = FailsInSplit.at(spark, small_dir, str(tmp_path))
    with pytest.raises(Exception, match="disk full"):
        failing.rebuild()
    assert count_versions(failing) == [1, 1, 1, 1, 1, 1, 0, 0, 0]

    summary = resume_build(spark, small_dir, str(tmp_path)).toArrow()
    actions = dict(
        zip(summary["table_name"].to_pylist(), summary["action"].to_pylist())
    )
    assert [actions[name] for name in TABLES] == ["reused"] * 6 + ["built"] * 3
    assert count_versions(failing) == [1] * 9
    uninterrupted = run_sql_definition(small_dir, "full_build")
    assert_same_rows(
        summary.drop_columns("action"),
        uninterrupted.drop_columns(["layer", "country_count"]),
    )

    with pytest.raises(Exception, match="disk full"):
        failing.rebuild()
    assert count_versions(failing) == [2, 2, 2, 2, 2, 2, 1, 1, 1]
    assert_same_rows(failing.summary(), uninterrupted)


def test_only_tables_that_a_changed_input_reaches_are_rebuilt_and_the_catalog_follows(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        indicator_sheet=[],
        model_sheet=[],
        analyst_overrides=[("Aland", 2024, 1)],
    )
    Build.at(spark, data_dir, str(tmp_path / "out")).register("steel_")
    for tons, reused in ((1, []), (2, list(TABLES)[:5])):
        write_tables(tmp_path, analyst_overrides=[("Aland", 2030, tons)])
        build = Build.at(spark, data_dir, str(tmp_path / "out"))
        assert build.ensure() == reused
        assert (
            spark.table("steel_marts.global_steel_dashboard")
            .first()
            .crude_steel_tons_thousands
            == tons
        )

    write_tables(tmp_path, override_edits=[(1, "Aland", 2030, 3, 1, day(0), day(0))])
    apply_edits(Build.at(spark, data_dir, str(tmp_path / "out")))
    assert (
        spark.table("steel_marts.global_steel_dashboard")
        .first()
        .crude_steel_tons_thousands
        == 3
    )
    with pytest.raises(Exception, match="disk full"):
        FailsInSplit.at(spark, data_dir, str(tmp_path / "out")).run(
            ["bof_eaf_forecast"]
        )
    assert spark.table("steel_gld.bof_eaf_forecast").first().bof_production == 3

    assert (
        "region and growth"
        in spark.catalog.getTable("steel_marts.global_steel_dashboard").description
    )
    assert all(
        column.description
        for column in spark.catalog.listColumns("steel_slv.clean_indicators")
    )


def test_refreshed_tables_are_not_reused_once_an_earlier_one_has_lost_the_edits(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        indicator_sheet=[],
        model_sheet=[],
        analyst_overrides=[("Aland", 2024, 1)],
        override_edits=[(1, "Aland", 2024, 5, 1, day(0), day(0))],
    )
    output = str(tmp_path / "out")
    assert rebuild_after_overrides(spark, data_dir, output).first().bof_production == 5
    build = Build.at(spark, data_dir, output)
    assert build.ensure() == list(TABLES)

    build.run(["crude_steel_forecast"])
    assert build.ensure() == list(TABLES)[:6]
    assert build.dashboard().first().bof_production == 1


def test_jobs_equal_a_fresh_build_after_the_import_changes(spark, tmp_path):
    def imported(folder, value):
        return write_tables(
            folder,
            indicator_sheet=[
                series(name, "Output", {2025: value}) for name in ("Aland", "Bland")
            ],
            analyst_overrides=[("Aland", 2024, 1), ("Bland", 2024, value)],
        )

    def rerun(job):
        folder = tmp_path / job.__name__
        output = str(tmp_path / job.__name__ / "out")
        release = series(
            "Aland",
            "Output",
            {2025: 40},
            release_id=1,
            published_at=day(0),
            received_at=day(0),
        )
        write_tables(
            folder,
            model_sheet=[
                (name, "Output", "90%", "2", "1") for name in ("Aland", "Bland")
            ],
            country_regions=[("Bland", "Europe")],
            override_edits=[(1, "Aland", 2024, 5, 1, day(0), day(0))],
            indicator_releases=[release],
        )
        job(spark, imported(folder, 2), output)
        assert_same_rows(
            job(spark, imported(folder, -6), output),
            run_sql_definition(str(folder), job.__name__),
        )
        return Build.at(spark, str(folder), output)

    jobs = (
        rebuild_after_overrides,
        rebuild_after_releases,
        publish_dashboard_extracts,
        build_expectations,
    )
    build = run_concurrently(spark, *(partial(rerun, job) for job in jobs))[0]
    before = count_versions(build)
    rebuild_after_overrides(spark, str(build.inputs.folder), str(build.warehouse.root))
    assert count_versions(build)[:5] == before[:5]


def test_bad_inputs_stop_the_build_before_any_write(spark, awkward_rows, tmp_path):
    data_dir = write_tables(tmp_path, **awkward_rows)
    output = tmp_path / "out"
    with pytest.raises(
        ValueError, match="Unreadable (best_correlation|slope|intercept|cagr) for "
    ):
        full_build(spark, data_dir, str(output), Settings(strict_params=True))
    pq.write_table(
        arrow_table("model_sheet", []).drop_columns("cagr"),
        tmp_path / "model_sheet.parquet",
    )
    with pytest.raises(SchemaError, match="at least 7 columns"):
        full_build(spark, data_dir, str(output))
    assert not output.exists()


def test_strict_parsing_succeeds_once_the_listed_cells_are_emptied(
    spark, awkward_rows, awkward_dir, tmp_path
):
    invalid = {
        (row.column_name, row.cell_text)
        for row in invalid_model_params(spark, awkward_dir).collect()
    }
    typed = arrow_table("model_sheet", awkward_rows["model_sheet"]).to_pylist()
    repaired = [
        {name: cell for name, cell in row.items() if (name, cell) not in invalid}
        for row in typed
    ]
    build = Build.at(
        spark,
        write_tables(tmp_path, model_sheet=repaired),
        str(tmp_path),
        Settings(strict_params=True),
    )
    build.run(["clean_model_params"])
    assert_same_rows(
        build.read("clean_model_params"),
        run_sql_definition(awkward_dir, "clean_model_params"),
    )
