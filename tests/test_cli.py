"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from ferrocast.cli import all_jobs, main
from ferrocast.sources.inputs import Inputs
from ferrocast.storage.layers import GOLD, MARTS
from ferrocast.storage.tables import Warehouse
from tests.compare import assert_same_rows, run_sql_definition
from tests.tables import write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_jobs())


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    "command",
    [["top_markets", "--stored"], ["stream_live_forecast", "--every", "1 minute"]],
)
def test_warehouse_options_require_output_flag(command, capsys):
    with pytest.raises(SystemExit):
        main([*command, "--data", "inputs"])
    assert "need --output" in capsys.readouterr().err


def test_stored_flag_is_rejected_for_unsupported_jobs(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "threshold_sensitivity",
                "--stored",
                "--data",
                "inputs",
                "--output",
                "warehouse",
            ]
        )
    assert "unrecognized arguments: --stored" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job", [job for job in all_jobs().values() if getattr(job, "accepts_stored", False)]
)
def test_jobs_accepting_stored_flag_read_stored_forecast(spark, empty_dir, job):
    class RaiseOnRead:
        def __iter__(self):
            raise LookupError("the stored forecast was read")

    with pytest.raises(LookupError, match="the stored forecast was read"):
        job(spark, Inputs(spark, empty_dir, stored=RaiseOnRead()))


def test_job_uses_settings_file(spark, small_dir, tmp_path, capsys):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text('{"fallback_tons": 12.5}')
    main(
        [
            "forecast_fallback",
            "--data",
            small_dir,
            "--output",
            str(tmp_path),
            "--settings",
            str(settings_path),
        ]
    )
    assert "12.500000" in capsys.readouterr().out
    stored_df = Warehouse(spark, str(tmp_path)).scan_model(GOLD, "forecast_fallback")
    assert stored_df.first().crude_steel_tons_thousands == 12.5


def test_report_can_read_stored_forecast(spark, tmp_path):
    common_args = [
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
        "--show",
        "0",
    ]
    write_tables(
        tmp_path,
        indicator_sheet=[],
        model_sheet=[("Aland", *[None] * 5, "SWIP")],
        analyst_overrides=[],
    )
    main(["full_build", *common_args])
    write_tables(tmp_path, model_sheet=[])
    main(["country_year_facts", "--stored", *common_args])
    assert (
        Warehouse(spark, str(tmp_path / "out"))
        .scan_model(MARTS, "country_year_facts")
        .first()
        .country
        == "Aland"
    )


def test_report_is_written_to_marts_layer(spark, small_dir, tmp_path):
    main(
        [
            "indicator_revisions",
            "--data",
            small_dir,
            "--output",
            str(tmp_path),
            "--show",
            "0",
        ]
    )
    stored_df = Warehouse(spark, str(tmp_path)).scan_model(MARTS, "indicator_revisions")
    assert_same_rows(stored_df, run_sql_definition(small_dir, "indicator_revisions"))
