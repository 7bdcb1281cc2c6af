"""Test that merges produce the same tables regardless of batching, replays or interruptions."""

import functools
from datetime import date

import pytest
from pyspark.sql.functions import col

from showloom import schema
from showloom.changes import merging, patches, snapshots
from showloom.model.star import GENRES, STAR_TABLES, RawStar, read_star
from showloom.model.wide import publish_wide_view
from showloom.plans import modelling
from showloom.plans.modelling import build_star
from showloom.sources.datasets import read_dataset, read_raw_titles
from showloom.sources.warehouse import Warehouse
from tests.helpers import (
    assert_matches_spec,
    make_change,
    fail_once,
    create_df,
    collect_sorted,
    interrupt_at_each_statement,
    title,
)


def test_merge_does_not_rewrite_files_of_unchanged_titles(spark, warehouse):
    original_files = warehouse.replace(
        schema.RAW_TABLE, create_df(spark, [title("s1"), title("s2")])
    ).inputFiles()
    merged_df = merging.merge_into_raw(
        warehouse,
        create_df(spark, [make_change(1, 5, "s1", "delete")], schema.CHANGES_SCHEMA),
    )
    assert collect_sorted(merged_df, "show_id") == [("s2",)]
    assert set(original_files) <= set(merged_df.inputFiles())


def test_reload_discards_earlier_patches(spark, warehouse):
    for change_id, show_id in enumerate(["s1", "s2"]):
        warehouse.replace(
            schema.RAW_TABLE, create_df(spark, [title("s1"), title("s2")])
        )
        merged_df = merging.merge_into_raw(
            warehouse,
            create_df(
                spark,
                [make_change(change_id, 5, show_id, "delete")],
                schema.CHANGES_SCHEMA,
            ),
        )
    assert collect_sorted(merged_df, "show_id") == [("s1",)]


@pytest.mark.parametrize(
    ("step", "table"), [("write_part", GENRES), ("create_view", GENRES)]
)
def test_interrupted_star_merge_completes_on_retry(
    spark, warehouse, odd_folder, monkeypatch, step, table
):
    raw_df = read_raw_titles(spark, odd_folder)
    changes_df = read_dataset(spark, odd_folder, "title_changes")
    build_star(warehouse, warehouse.replace(schema.RAW_TABLE, raw_df))
    publish_wide_view(warehouse)
    monkeypatch.setattr(Warehouse, step, fail_once(getattr(Warehouse, step), table))
    with pytest.raises(OSError):
        merging.merge_into_star(warehouse, changes_df)
    merging.merge_into_star(warehouse, changes_df)

    stored_star = read_star(warehouse)
    rebuilt_star = RawStar(merging.merge_into_raw(warehouse, changes_df))
    assert all(
        collect_sorted(stored_star[name]) == collect_sorted(rebuilt_star[name])
        for name in STAR_TABLES
    )
    view_ids = set(collect_sorted(warehouse.read("titles_wide"), "show_id"))
    assert view_ids == set(collect_sorted(warehouse.read(schema.RAW_TABLE), "show_id"))


@pytest.mark.parametrize(
    "job", ["first merge", "second merge", "folding merge", "load after a merge"]
)
def test_raw_table_updates_are_atomic(spark, warehouse, monkeypatch, job):
    def delete(show_id, **options):
        patches.replace_titles(
            warehouse,
            schema.RAW_TABLE,
            create_df(spark, [title(show_id)]),
            create_df(spark, []),
            **options
        )

    def load(*show_ids):
        warehouse.replace(schema.RAW_TABLE, create_df(spark, map(title, show_ids)))

    def reset_table():
        load("s1", "s2")
        if job != "first merge":
            delete("s0")

    jobs = {
        "folding merge": lambda: delete("s1", most_patched_ids=0),
        "load after a merge": lambda: load("s2"),
    }
    reset_table()
    observed_states = []
    for _ in interrupt_at_each_statement(
        monkeypatch, jobs.get(job, lambda: delete("s1"))
    ):
        observed_states.append(
            collect_sorted(
                spark.newSession().table(warehouse.qualified(schema.RAW_TABLE)),
                "show_id",
            )
        )
        reset_table()
    # The first statement registers the new files, and the second makes them visible to readers.
    assert observed_states == [[("s1",), ("s2",)]] * 2 + [[("s2",)]] * max(
        len(observed_states) - 2, 1
    )


def test_tables_stay_readable_when_rebucketing_is_interrupted(
    spark, warehouse, monkeypatch
):
    old_df = create_df(spark, [title("old")])
    new_df = create_df(spark, [title("new")])
    monkeypatch.setattr(modelling, "STAR_TABLES", STAR_TABLES[:2])
    build_star(warehouse, old_df, buckets=2)
    for finished in interrupt_at_each_statement(
        monkeypatch, lambda: build_star(warehouse, new_df, buckets=3)
    ):
        for name in STAR_TABLES[:2]:
            assert collect_sorted(warehouse.read(name), "show_id") in (
                [("new",)],
                finished or [("old",)],
            )
        build_star(warehouse, old_df, buckets=2)


def create_snapshot_df(spark, month, *rows):
    return create_df(
        spark,
        [{"snapshot_date": date(2025, month, 1), **row} for row in rows],
        schema.SNAPSHOTS_SCHEMA,
    )


def collect_validity_periods(history_df):
    return sorted(
        (row.valid_from.month, row.valid_to and row.valid_to.month, row.rating)
        for row in history_df.collect()
    )


@pytest.mark.parametrize("march", ["PG", "R"])
def test_late_arriving_snapshot_is_backfilled_into_history(spark, warehouse, march):
    for month, rating in [(1, "PG"), (3, march), (2, "G"), (4, march)]:
        history_df = snapshots.merge_history(
            warehouse, create_snapshot_df(spark, month, title("s1", rating=rating))
        )
    assert collect_validity_periods(history_df) == [
        (1, 2, "PG"),
        (2, 3, "G"),
        (3, None, march),
    ]


def test_history_merge_is_atomic_and_does_not_rewrite_closed_versions(
    spark, warehouse, monkeypatch
):
    def merge(month, rating):
        return snapshots.merge_history(
            warehouse, create_snapshot_df(spark, month, title("s1", rating=rating))
        )

    def get_closed_version_files():
        return set(
            spark.table(
                warehouse.parts(snapshots.HISTORY_TABLE)["closed"].table
            ).inputFiles()
        )

    merge(1, "PG")
    before = collect_validity_periods(merge(2, "G"))
    original_files = get_closed_version_files()
    for finished in interrupt_at_each_statement(monkeypatch, lambda: merge(3, "R")):
        after = [(1, 2, "PG"), (2, 3, "G"), (3, None, "R")]
        assert collect_validity_periods(warehouse.read(snapshots.HISTORY_TABLE)) in (
            after,
            finished or before,
        )
    assert original_files and original_files < get_closed_version_files()


def test_incremental_snapshot_merges_match_full_history(spark, warehouse, odd_folder):
    snapshots_df = read_dataset(spark, odd_folder, "title_snapshots")
    snapshot_dates = [
        day
        for (day,) in collect_sorted(snapshots_df.select("snapshot_date").distinct())
    ]
    for day in [*snapshot_dates, snapshot_dates[-1]]:
        history_df = snapshots.merge_history(
            warehouse, snapshots_df.where(col("snapshot_date") == day)
        )
    assert_matches_spec(history_df, "title_history", odd_folder)


def test_reappearing_version_gets_new_validity_period(spark):
    row_by_month = {
        1: title("s1"),
        2: title("s1", rating=None),
        3: title(None),
        4: title("s1"),
    }
    snapshot_dates = {month: date(2025, month, 1) for month in row_by_month}
    snapshots_df = create_df(
        spark,
        [
            {"snapshot_date": snapshot_dates[month], **row}
            for month, row in row_by_month.items()
        ],
        schema.SNAPSHOTS_SCHEMA,
    )
    assert collect_sorted(
        snapshots.extend_history(None, snapshots_df), "valid_from", "valid_to", "rating"
    ) == [
        (snapshot_dates[1], snapshot_dates[2], "PG"),
        (snapshot_dates[2], snapshot_dates[3], None),
        (snapshot_dates[4], None, "PG"),
    ]
    assert collect_sorted(snapshots.diff_snapshots(snapshots_df)) == [
        (snapshot_dates[2], "s1", "changed", "rating"),
        (snapshot_dates[3], "s1", "removed", None),
        (snapshot_dates[4], "s1", "added", None),
    ]
