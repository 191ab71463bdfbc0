"""Streams end with the same rows whatever the batches, restarts and crashes on the way."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ferrocast.operators.projections import SchemaError
from ferrocast.plans.changes import EDITS, RELEASES
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs
from ferrocast.storage.layers import MARTS, QUARANTINE, SILVER
from ferrocast.storage.tables import History, Warehouse
from ferrocast.streaming import alerts, forecasts, ingest
from ferrocast.streaming.runner import Pace, append_stream, read_feed
from tests.compare import assert_same_rows, run_sql_definition, run_sql
from tests.tables import (
    arrow_table,
    day,
    land,
    series,
    write_export_files,
    write_tables,
)

FEEDS = ("indicator_releases", "override_edits", "sheet_export_lines")

STREAMS = [
    ingest.stream_sheet_exports,
    ingest.stream_clean_releases,
    ingest.stream_release_quality,
    forecasts.stream_modeled_forecast,
    forecasts.stream_live_forecast,
    forecasts.stream_regional_demand,
    alerts.stream_override_alerts,
    alerts.stream_stale_overrides,
]


def split_into_batches(name, rows):
    """A feed in two random deliveries. An exported file stays whole."""
    if name == "sheet_export_lines":
        return [
            [row for row in rows if (row[0] < "indicators_p") == first]
            for first in (True, False)
        ]
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[0::2], shuffled[1::2]]


@pytest.fixture(scope="module")
def crash_points():
    """Maps an output folder to 'before' or 'after': where its next batch's final commit will fail."""
    points, commit = {}, History.commit

    def crashing(history, version):
        point = (
            points.pop(str(history.path).rsplit("/", 2)[0], None)
            if "batch_id" in version.tags
            else None
        )
        if point != "before":
            commit(history, version)
        if point:
            raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(History, "commit", crashing)
        yield points


@pytest.fixture(scope="module")
def eventful_runs(spark, awkward_rows, crash_points, tmp_path_factory):
    """All streams side by side, each through two deliveries that both end in a crash and a restart."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    for name, value in spark.conf.getAll.items():
        if name.startswith("spark.sql.streaming"):
            session.conf.set(name, value)

    def run(job, folder):
        output = str(folder / "out")
        data_dir = write_tables(
            folder,
            **{name: rows for name, rows in awkward_rows.items() if name not in FEEDS},
        )
        for delivery, point in enumerate(("before", "after")):
            for name in FEEDS:
                land(
                    folder, name, split_into_batches(name, awkward_rows[name])[delivery]
                )
            crash_points[output] = point
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(session, data_dir, output)
            result = job(session, data_dir, output)
        return result

    with ThreadPoolExecutor() as pool:
        return {
            job: pool.submit(run, job, tmp_path_factory.mktemp(job.__name__))
            for job in STREAMS
        }


def test_text_files_are_picked_up_one_by_one_and_bad_ones_quarantined(
    spark, awkward_rows, awkward_dir, tmp_path
):
    folder = write_export_files(
        tmp_path / "landing", awkward_rows["sheet_export_lines"]
    )
    output = str(tmp_path / "out")
    values = ingest.stream_sheet_exports(
        spark, "", output, pace=Pace(files_per_batch=6), exports=folder
    )
    assert_same_rows(values, run_sql_definition(awkward_dir, "stream_sheet_exports"))
    quarantined = Warehouse(spark, output).scan_model(QUARANTINE, "exported_indicators")
    reasons = {row.reason for row in quarantined.collect()}
    assert reasons == {"bad_header", "empty_line", "bad_quoting", "wrong_field_count"}


def test_edits_without_a_key_are_quarantined_once_each(spark, awkward_dir, tmp_path):
    forecasts.stream_live_forecast(spark, awkward_dir, str(tmp_path))
    quarantined = Warehouse(spark, str(tmp_path)).scan_model(
        QUARANTINE, "live_crude_steel_forecast"
    )
    keyless = (
        "SELECT DISTINCT * FROM override_edits WHERE country IS NULL OR year IS NULL"
    )
    assert_same_rows(quarantined.drop("reason"), run_sql(awkward_dir, keyless))


@pytest.mark.parametrize(
    "job", [job for job in STREAMS if job.__module__ == forecasts.__name__]
)
def test_a_forecast_stream_resumes_only_on_the_rows_and_settings_it_started_from(
    spark, tmp_path, monkeypatch, job
):
    def run(slope, settings=DEFAULTS):
        data_dir = write_tables(
            tmp_path, model_sheet=[("Aland", "Output", "90%", slope, "1")]
        )
        return job(spark, data_dir, str(tmp_path / "out"), settings).collect()

    monkeypatch.setattr(forecasts, "run_into", lambda table, *_, **__: table.read())
    sheet = [series("Aland", "Output", {2024: 10})]
    write_tables(
        tmp_path,
        indicator_sheet=sheet,
        analyst_overrides=[],
        indicator_releases=[],
        override_edits=[],
    )
    (first,) = run("2")
    with pytest.raises(ValueError, match="other model_sheet"):
        run("3")
    with pytest.raises(ValueError, match="other settings"):
        run("2", Settings(last_year=2030))
    assert run("2") == [first]


def test_stale_overrides_keep_each_release_once_and_split_a_busy_country(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    releases = [
        series(
            "Bigland", "Output", release_id=n, published_at=day(2), received_at=day(2)
        )
        for n in range(20)
    ]
    data_dir = write_tables(
        tmp_path,
        model_sheet=[("Bigland", "Output")] * 2,
        indicator_releases=releases * 2,
        override_edits=[
            (number, "Bigland", 2024, 1, 1, day(1), day(1)) for number in range(4000)
        ],
    )
    files = alerts.stream_stale_overrides(
        spark, data_dir, str(tmp_path / "out")
    ).inputFiles()
    written = [
        pq.read_metadata(file.removeprefix("file://")).num_rows for file in files
    ]
    assert sum(written) == 80_000 and max(written) < 0.3 * sum(written)
    seen = Warehouse(spark, str(tmp_path / "out" / MARTS)).scan_model(
        "stale_overrides", "seen"
    )
    assert seen.where("release_id IS NOT NULL").count() == 20


def test_a_feed_may_start_empty_but_not_lack_a_column(spark, tmp_path):
    feed = tmp_path / "indicator_releases.parquet"
    feed.mkdir()
    assert ingest.stream_clean_releases(spark, str(tmp_path)).isEmpty()
    pq.write_table(
        arrow_table("indicator_releases", []).drop_columns("release_id"),
        feed / "part-0.parquet",
    )
    with pytest.raises(SchemaError, match="missing columns: release_id"):
        ingest.stream_clean_releases(spark, str(tmp_path))


def test_releases_may_have_bare_year_headers_from_the_start_or_later(spark, tmp_path):
    feed = tmp_path / "indicator_releases.parquet"
    feed.mkdir()
    for number, bare in ((1, False), (2, True)):
        row = series(
            "Aland",
            "Output",
            {2024: number},
            release_id=number,
            published_at=day(0),
            received_at=day(0),
        )
        release = arrow_table("indicator_releases", [row])
        headers = [
            name.removeprefix("y") if bare else name for name in release.column_names
        ]
        pq.write_table(
            release.rename_columns(headers).select(headers[::-1]),
            feed / f"{number}.parquet",
        )
        if not bare:
            opened_before = read_feed(
                Inputs(spark, str(tmp_path)), RELEASES.name, RELEASES.schema
            )
    stored = append_stream(
        Warehouse(spark).table(SILVER, "releases"), opened_before, Pace()
    )
    assert sorted(row.y2024 for row in stored.collect()) == ["1", "2"]
    assert sorted(
        row.value
        for row in ingest.stream_clean_releases(spark, str(tmp_path)).collect()
    ) == [1, 2]


def test_a_csv_feed_is_read_by_its_header_and_a_later_change_of_header_stops_it(
    spark, tmp_path
):
    feed = tmp_path / "override_edits.csv"
    table = Warehouse(spark).table(SILVER, "edits")
    feed.mkdir()
    (feed / "1.csv").write_text(
        ",".join(reversed(EDITS.schema)) + '\n"two\nlines",,,7,1.5,2024,Aland,1\n'
    )
    stream = read_feed(Inputs(spark, str(tmp_path)), EDITS.name, EDITS.schema)
    assert append_stream(table, stream, Pace()).collect() == [
        (1, "Aland", 2024, 1.5, 7, None, None, "two\nlines")
    ]
    (feed / "2.csv").write_text(",".join(EDITS.schema) + "\n2,Bland,2024,1,7,,,\n")
    with pytest.raises(StreamingQueryException, match="2.csv"):
        append_stream(table, stream, Pace())
    assert table.read().count() == 1


def test_a_running_stream_takes_in_files_that_land_later(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "out")).table(SILVER, "released_indicators")

    def release(number):
        row = series(
            "Aland",
            "Output",
            {2024: number},
            release_id=number,
            published_at=day(0),
            received_at=day(0),
        )
        land(tmp_path, "indicator_releases", [row])

    def await_batch(number):
        deadline = time.monotonic() + 120
        while (
            table.tag("batch_id", -1) < number
            and time.monotonic() < deadline
            and not running.done()
        ):
            time.sleep(0.1)

    release(1)
    with ThreadPoolExecutor() as pool:
        pace = Pace(interval="200 milliseconds")
        running = pool.submit(
            ingest.stream_clean_releases,
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            pace=pace,
        )
        await_batch(0)
        release(2)
        await_batch(1)
        for query in spark.streams.active:
            query.stop()
    assert sorted(row.value for row in running.result().collect()) == [1, 2]
