"""Tests that rows unused by any model or release are filtered before shuffling, even with auto-broadcast disabled."""

from ferrocast.jobs.build import Build
from ferrocast.jobs.refresh import apply_releases
from ferrocast.operators.joins import join_model_params
from ferrocast.storage.tables import Table
from tests.compare import assert_same_rows, run_sql_definition
from tests.plans import count_shuffled_rows
from tests.tables import day, series, write_tables


def test_indicator_values_used_only_by_other_countries_are_not_shuffled(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    values_df = spark.range(10_000).selectExpr(
        "string(id div 100) AS country", "string(id % 100) AS indicator", "id"
    )
    params_df = spark.range(100).selectExpr(
        "string(id) AS country", "string(id) AS indicator_used"
    )
    joined_df = join_model_params(values_df, params_df)
    assert sorted(row.id for row in joined_df.collect()) == [
        101 * i for i in range(100)
    ]
    assert count_shuffled_rows(joined_df) < 1000


def test_apply_releases_does_not_shuffle_unaffected_series(
    spark, tmp_path, configure, monkeypatch
):
    timestamps = {"published_at": day(0), "received_at": day(0)}
    unaffected_series = [
        series(f"Land {i}", name)
        for i in range(2000)
        for name in ("Output", "EAF share")
    ]
    data_dir = write_tables(
        tmp_path,
        indicator_sheet=[
            *unaffected_series,
            series("Aland", "Output", {2025: 1}, sector="Cars"),
            series(" Aland:AL", "Output", {2026: 2}, sector=" Cars, vans"),
            series("Aland", "EAF share", {2025: 30}),
        ],
        model_sheet=[("Aland", "Output", "90%", "2", "1")],
        analyst_overrides=[],
        country_regions=[],
        indicator_releases=[
            series(
                "Aland", "Output", {2025: 40}, sector="Cars", release_id=1, **timestamps
            )
        ],
    )
    build = Build.at(spark, data_dir, str(tmp_path / "out"))
    build.rebuild()
    shuffled_row_counts = {}
    original_upsert = Table.upsert

    def upsert_spy(table, rows, *args, **kwargs):
        rows.collect()
        shuffled_row_counts[str(table.path)] = count_shuffled_rows(rows)
        return original_upsert(table, rows, *args, **kwargs)

    monkeypatch.setattr(Table, "upsert", upsert_spy)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    apply_releases(build)
    assert max(shuffled_row_counts.values()) < 200
    assert sorted(row.value for row in build.read("clean_indicators").collect()) == [
        2,
        30,
        40,
    ]
    assert_same_rows(
        build.dashboard(), run_sql_definition(data_dir, "rebuild_after_releases")
    )
