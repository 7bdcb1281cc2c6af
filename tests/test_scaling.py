"""Tests that queries scale to a large, skewed catalogue and handle an empty one."""

import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id

from showloom import schema
from showloom.model.star import RawStar
from showloom.model.wide import publish_wide_view
from showloom.operators.lanes import salted_join
from showloom.plans.modelling import build_star
from showloom.registry import get_all_queries
from showloom.reports.star import countries, directors, genres, overview
from showloom.reports.star.selection import SelectedStar
from showloom.reports.studies import people, scope
from showloom.reports.view import catalog, series, talent
from showloom.reports.view.rows import RawView
from showloom.reports.view.selection import SelectedView
from showloom.session import create_summary_df
from showloom.sources.datasets import read_raw_titles
from tests.helpers import (
    assert_matches_spec,
    data_folder,
    collect_plan_metrics,
    create_df,
    collect_sorted,
    title,
    write_parquet,
)

QUERIES = get_all_queries()
REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("reports", "model")
]

# Jobs that fail validation when there are no input files or rows.
QUERIES_WITH_VALIDATION = {
    *("landing_check", "raw_load", "raw_load_rejects", "catalog_refresh"),
    *("raw_profile", "stg_titles", "clean_and_model"),
}


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, columns in schema.INPUT_TABLES.items():
        write_parquet(folder / f"{name}.parquet", [], columns)
    return str(folder)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_non_equi_joins_and_description_scans(
    spark, as_if_large, empty_folder, capsys, name
):
    QUERIES[name](spark, empty_folder).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan)
    assert name == "dim_showtitle" or not re.search("ReadSchema: .*description", plan)


@pytest.mark.parametrize(
    "name",
    [
        "catalog_kpis",
        "genre_rating_matrix",
        "titles_joined",
        "catalog_listing",
        "country_genre_mix",
    ],
)
def test_report_scans_catalogue_at_most_three_times_without_checkpointing(
    spark, as_if_large, capsys, name
):
    checkpoints_before = set(os.listdir(spark.conf.get("spark.checkpoint.dir")))
    spark.sparkContext.setJobGroup(f"planning {name}", "")
    report_df = QUERIES[name](spark, data_folder("sf0.001"))
    planning_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(
        f"planning {name}"
    )
    assert report_df.collect()
    report_df.explain()
    executed_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert 0 < executed_plan.count("FileScan") <= 3 - len(planning_job_ids)
    assert set(os.listdir(spark.conf.get("spark.checkpoint.dir"))) == checkpoints_before


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_folder, capsys):
    QUERIES["additions_by_year"](spark, odd_folder).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PushedFilters: .*In\(show_type", plan)
    assert (
        "ReadSchema: struct<show_type:string,date_added:string,release_year:bigint>"
        in plan
    )


def test_bucketed_star_schema_joins_without_shuffle(
    spark, warehouse, as_if_large, odd_folder, capsys
):
    raw_df = read_raw_titles(spark, odd_folder)
    for num_buckets in (3, 4, 4, None):
        build_star(warehouse, raw_df, num_buckets)
        wide_df = publish_wide_view(warehouse)
        wide_df.explain()
        assert ("Exchange" in capsys.readouterr().out) == (num_buckets is None)
        assert_matches_spec(wide_df, "titles_wide", odd_folder)


def test_hot_key_join_rows_are_counted_without_materialising_them(spark, as_if_large):
    copies = 200_000
    raw_df = (
        create_df(spark, [title("s1")])
        .withColumn("copy", explode(sequence(lit(1), lit(copies))))
        .drop("copy")
    )
    star = SelectedStar(RawStar(raw_df))
    view = SelectedView(RawView(raw_df))
    assert collect_sorted(countries.top_countries(star)) == [("Norland", copies**2, 1)]
    assert collect_sorted(genres.genre_rating_matrix(star)) == [
        ("Sagas", "PG", copies**2)
    ]
    assert collect_sorted(people.top_cast_per_country(raw_df)) == [
        ("Norland", "Bo", 1, 1)
    ]
    assert collect_sorted(catalog.rating_counts(view)) == [("PG", copies**3)]
    assert collect_sorted(talent.new_vs_returning_directors(view)) == [
        (2020, talent.NEW, copies**3, 100.0)
    ]


def test_hot_key_with_distinct_rows_scales_linearly(spark, as_if_large):
    copies = 200_000
    raw_df = create_df(spark, [title("s1")]).withColumn(
        "copy", explode(sequence(lit(1), lit(copies)))
    )
    raw_df = raw_df.withColumns(
        dict.fromkeys(["title", "director"], col("copy").cast("string"))
    ).drop("copy")
    view = SelectedView(RawView(raw_df))
    assert collect_sorted(
        directors.director_repeat_rate(SelectedStar(RawStar(raw_df)))
    ) == [(copies, copies, 100.0)]
    assert collect_sorted(talent.new_vs_returning_directors(view)) == [
        (2020, talent.NEW, copies**3, 100.0)
    ]
    assert collect_sorted(series.franchise_distribution(view)) == [
        (copies**2 - 1, copies, True)
    ]


def count_rows_per_partition(df):
    return [
        count
        for (count,) in collect_sorted(
            df.groupBy(spark_partition_id()).count(), "count"
        )
    ]


@pytest.mark.parametrize("variants", [1, 10, 100])
@pytest.mark.parametrize("report", ["wide view", "details", "listing"])
def test_hot_key_output_is_spread_across_partitions(spark, warehouse, report, variants):
    hot_key_rows = [
        title("s1", **dict.fromkeys(["title", "rating", "duration"], str(n % variants)))
        for n in range(100)
    ]
    raw_df = create_df(
        spark,
        [*hot_key_rows, title("s2"), title("s3", title=" "), title("s3", title=None)],
    )
    if report == "wide view":
        build_star(warehouse, raw_df)
        report_df = publish_wide_view(warehouse)
    elif report == "details":
        report_df = overview.details(SelectedStar(RawStar(raw_df)))
    else:
        report_df = catalog.listing(SelectedView(RawView(raw_df)))

    counts_df = report_df.groupBy("show_id", "title", "rating", "duration").agg(
        F.count("*").alias("copies")
    )
    expected = [("s1", (100 // variants) ** 3, variants**3), ("s2", 1, 1), ("s3", 4, 1)]
    assert collect_sorted(counts_df.groupBy("show_id", "copies").count()) == expected
    assert max(count_rows_per_partition(report_df)) <= 100**3 / 2


def test_salted_join_matches_inner_join_and_spreads_hot_keys(spark):
    def create_skewed_df(value_col, counts_by_key):
        rows = [(key, i) for key, count in counts_by_key.items() for i in range(count)]
        return create_summary_df(spark, rows, f"key string, {value_col} long")

    left_df = create_skewed_df(
        "country", {"tall": 3000, "wide": 2, "small": 3, "alone": 1, None: 5}
    )
    right_df = create_skewed_df("name", {"tall": 4, "wide": 6000, "small": 2, None: 5})
    joined_df = salted_join(left_df, right_df, "key")
    assert collect_sorted(joined_df) == collect_sorted(left_df.join(right_df, "key"))
    assert max(count_rows_per_partition(joined_df)) < 12_000


def test_range_join_fan_out_is_spread_across_tasks_and_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(scope, "_COUNTS_PER_TASK", 2000, raising=False)
    ranges_schema = "selection_id long, year_lo long, year_hi long"
    study_scope = scope.StudyScope(
        create_summary_df(
            spark, [(i, 2000 + i, 2030) for i in range(20)], ranges_schema
        )
    )
    credits_df = study_scope.rows(
        create_df(spark, [title("s1", director=f"D{i}") for i in range(1000)])
    )
    counts_df = study_scope.count(credits_df, "director", titles=F.count("*"))
    assert (
        sum(collect_plan_metrics(counts_df, "Exchange", "shuffleRecordsWritten"))
        <= 1000
    )
    assert collect_sorted(counts_df) == sorted(
        (selection, f"D{n}", 1) for selection in range(20) for n in range(1000)
    )
    assert max(count_rows_per_partition(counts_df)) < 3000
