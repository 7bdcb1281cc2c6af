"""Tests for batch job behaviour: quality gates, quarantine, validation results, the run log and restarts."""

from datetime import date

import pytest

from showloom import schema
from showloom.errors import DataQualityError, LandingError
from showloom.model.star import FACTS, STAR_TABLES, RawStar, read_star
from showloom.plans import loading, modelling, publishing, refresh, runs
from showloom.quality import raw_checks, staging_checks, star_checks
from showloom.quality.queries import star_coverage
from tests.helpers import csv_text, create_df, collect_sorted, title, write_files


def collect_stage_statuses(warehouse):
    finished_df = (
        warehouse.read(runs.RUN_LOG)
        .where("ended_at >= started_at")
        .orderBy("started_at")
    )
    return [(entry.stage, entry.status) for entry in finished_df.collect()]


def test_staging_fills_imputes_quarantines_and_warns(spark, warehouse, caplog):
    rows = [
        title(
            "filled",
            director=" ",
            country=None,
            rating="\xa0R ",
            date_added="",
            release_year=2013,
        ),
        title("undated", date_added=None, release_year=None),
        title("unreadable", date_added="soon"),
    ]
    staged_df = modelling.stage_titles(warehouse, create_df(spark, rows))
    assert collect_sorted(
        staged_df, "show_id", "director", "country", "rating", "date_added"
    ) == [
        ("filled", "Unknown", "International", "R", date(2013, 1, 1)),
        ("undated", "Ana", "Norland", "PG", None),
    ]
    assert collect_sorted(warehouse.read(modelling.STAGING_QUARANTINE)) == [
        tuple(rows[2].values())
    ]
    assert "Nulls left in staging" in caplog.text


def test_strict_staging_fails_before_writing(spark, warehouse):
    with pytest.raises(DataQualityError, match="soon"):
        modelling.stage_titles(
            warehouse,
            create_df(spark, [title("s1"), title("s2", date_added="soon")]),
            strict=True,
        )
    assert not warehouse.exists(modelling.STAGING_TABLE)
    assert not warehouse.exists(modelling.STAGING_QUARANTINE)


def test_profile_rejects_missing_columns_and_empty_input(spark):
    raw_df = create_df(spark, [title("s1")])
    with pytest.raises(DataQualityError, match="director, rating"):
        raw_checks.profile(raw_df.drop("rating", "director"))
    with pytest.raises(DataQualityError, match="no rows"):
        raw_checks.profile(raw_df.limit(0))


def test_audit_returns_zeros_for_empty_input(spark):
    assert set(staging_checks.audit(create_df(spark, [])).first()) == {0}


@pytest.mark.parametrize(
    ("extra", "failed"),
    [
        (title("s2", listed_in=","), []),
        (title("s1"), [("unique:fact_showlist.show_id",)]),
        (title(None), [("not_null:fact_showlist.show_id",)]),
        (title("s2", title=" "), [("equal_rows:fact_showlist.dim_showtitle",)]),
    ],
)
def test_each_violation_fails_only_the_matching_data_test(
    spark, warehouse, extra, failed
):
    modelling.build_star(warehouse, create_df(spark, [title("s1"), extra]))
    result = modelling.check_star(warehouse)
    assert collect_sorted(result.report.where("NOT passed"), "test_name") == failed
    assert result.passed == (not failed)
    assert result.report.count() == 9


def test_publish_quarantines_by_first_matching_rule(spark, warehouse):
    rows = [
        title(None, title=None),
        title("s1"),
        title("s1", title=" "),
        *[title("s2")] * 3,
    ]
    rows += [title("s3", rating=None), title("s3", rating=None), title("s3", rating="")]
    assert publishing.publish_star(warehouse, create_df(spark, rows)).passed
    assert collect_sorted(warehouse.read(FACTS), "show_id") == [("s1",), ("s2",)]
    assert collect_sorted(
        warehouse.read(publishing.STAR_QUARANTINE), "show_id", "rule", "rating"
    ) == [
        (None, "null_id", "PG"),
        ("s1", "blank_title", "PG"),
        *[("s2", "extra_copy", "PG")] * 2,
        ("s3", "conflicting_id", None),
        ("s3", "conflicting_id", ""),
        ("s3", "extra_copy", None),
    ]


def test_star_schema_is_not_published_when_data_test_fails(
    spark, warehouse, monkeypatch
):
    modelling.build_star(warehouse, create_df(spark, [title("old")]))
    monkeypatch.setitem(star_checks.REQUIRED_COLUMNS, FACTS, ("show_id", "duration"))
    result = publishing.publish_star(
        warehouse, create_df(spark, [title("new", duration=None)])
    )
    assert result.failure == "Failed tests: not_null:fact_showlist.duration"
    assert all(
        collect_sorted(warehouse.read(name), "show_id") == [("old",)]
        for name in STAR_TABLES
    )


def test_coverage_detects_partial_build(spark, warehouse):
    modelling.build_star(warehouse, create_df(spark, [title("s1"), title("s2")]))
    warehouse.replace(
        FACTS,
        RawStar(create_df(spark, [title("s1"), title("s3"), title("s4"), title(None)]))[
            FACTS
        ],
    )
    assert {row[1:] for row in star_coverage(spark, "unused", warehouse).collect()} == {
        (1, 2, 1)
    }


def test_empty_staging_aborts_run_before_building_star_schema(spark, warehouse):
    with pytest.raises(DataQualityError, match="no rows"):
        refresh.clean_and_model(
            warehouse, create_df(spark, [title("s1", date_added="soon")])
        )
    assert not warehouse.exists(FACTS)
    assert collect_stage_statuses(warehouse) == [("staging", runs.ABORTED)]


def test_failed_data_tests_mark_run_failed_but_keep_tables(spark, warehouse):
    raw_df = create_df(spark, [title("s1"), title("s1", date_added=None)])
    first_report = collect_sorted(refresh.clean_and_model(warehouse, raw_df).report)
    result = refresh.clean_and_model(warehouse, raw_df, resume=True)
    assert "unique:fact_showlist.show_id" in result.failure
    assert collect_sorted(result.report) == first_report
    assert collect_sorted(warehouse.read(FACTS), "date_added") == [
        (None,),
        (date(2020, 3, 3),),
    ]
    statuses_per_run = [
        ("staging", runs.SUCCEEDED),
        ("model", runs.SUCCEEDED),
        ("test", runs.FAILED),
    ]
    assert collect_stage_statuses(warehouse) == statuses_per_run * 2


def test_strict_refresh_logs_abort_reason(warehouse, tmp_path):
    write_files(tmp_path, {"a.csv": csv_text([title("s1")]), "b.csv": ""})
    with pytest.raises(LandingError):
        refresh.refresh_catalog(warehouse, str(tmp_path), strict=True)
    assert collect_stage_statuses(warehouse) == [
        ("landing", runs.SUCCEEDED),
        ("load", runs.ABORTED),
    ]
    assert (
        "b.csv was refused (empty)"
        in warehouse.read(runs.RUN_LOG).where("error IS NOT NULL").first().error
    )


@pytest.mark.parametrize(
    ("module", "step"), [(loading, "check_landing"), (modelling, "build_star")]
)
def test_refresh_resumes_from_interrupted_stage(
    warehouse, tmp_path, monkeypatch, module, step
):
    write_files(tmp_path, {"a.csv": csv_text([title("s1"), title("s2")])})
    original_step = getattr(module, step)

    def run_then_interrupt(*args):
        original_step(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(module, step, run_then_interrupt)
        refresh.refresh_catalog(warehouse, str(tmp_path))

    assert refresh.refresh_catalog(warehouse, str(tmp_path), resume=True).passed
    assert collect_stage_statuses(warehouse) == [
        (stage, runs.SUCCEEDED) for stage in ("landing", "load", "model", "test")
    ]
    assert len(set(collect_sorted(warehouse.read(runs.RUN_LOG), "run_id"))) == 1
    raw_df = warehouse.read(schema.RAW_TABLE)
    stored_star = read_star(warehouse)
    assert collect_sorted(raw_df, "show_id") == [("s1",), ("s2",)]
    assert all(
        collect_sorted(stored_star[name]) == collect_sorted(RawStar(raw_df)[name])
        for name in STAR_TABLES
    )
