"""Tests for table writes: upserts, partition overwrites, idempotency and atomicity on failure."""

import json
from dataclasses import asdict, replace
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col

from millrace.operators.merge import add_up
from millrace.sources import files
from millrace.sources.database import Database, DatabaseTable
from millrace.sources.datasets import from_records
from millrace.sources.keyed import KeyedTable, SequencedCommit, refresh_summary
from millrace.sources.tables import DailyTable, append_audit
from tests.support import collect_sorted_tuples, utc

SCHEMA = "id string not null, day date not null, value bigint not null"
MONDAY, TUESDAY, WEDNESDAY = (date(2026, 4, day) for day in (6, 7, 8))
EXISTING_ROWS = [("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", WEDNESDAY, 3)]


@pytest.fixture
def rows(spark):
    return lambda *records: from_records(spark, records, SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, ["id"], split_by="day")
    table.upsert(rows(*EXISTING_ROWS))
    return table


def test_upsert_rewrites_only_affected_partitions(keyed, rows):
    previous_version = keyed.version()
    snapshot_df = keyed.read()
    keyed.upsert(rows(("a", TUESDAY, 10), ("d", TUESDAY, 4)))
    assert collect_sorted_tuples(keyed.read()) == [
        ("a", TUESDAY, 10),
        *EXISTING_ROWS[1:],
        ("d", TUESDAY, 4),
    ]
    assert (
        keyed.version().folders[str(WEDNESDAY)]
        == previous_version.folders[str(WEDNESDAY)]
    )
    assert [path.rpartition("=")[2] for path in keyed.unused_folders()] == [str(MONDAY)]
    assert collect_sorted_tuples(snapshot_df) == EXISTING_ROWS


def test_null_in_required_column_fails_entire_write(keyed, rows):
    with pytest.raises(Exception, match="column value may not be null"):
        keyed.upsert(rows(("a", MONDAY, 10), ("b", TUESDAY, None)))
    assert collect_sorted_tuples(keyed.read()) == EXISTING_ROWS


def test_crash_between_write_and_commit_leaves_table_unchanged(
    keyed, rows, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "create_file", lambda *_: 1 / 0)
        keyed.upsert(rows(("a", MONDAY, 10)))
    assert collect_sorted_tuples(keyed.read()) == EXISTING_ROWS
    keyed.upsert(rows(("a", MONDAY, 11)))
    assert collect_sorted_tuples(keyed.read()) == [
        ("a", MONDAY, 11),
        *EXISTING_ROWS[1:],
    ]


def test_labelled_merge_is_idempotent(keyed, rows):
    merge = partial(
        keyed.merge,
        rows(("a", MONDAY, 5)),
        partial(add_up, keys=["id", "day"]),
        label="first",
    )
    merge()
    keyed.upsert(rows(("d", MONDAY, 4)), label="second")
    merge()
    assert collect_sorted_tuples(keyed.read()) == [
        ("a", MONDAY, 6),
        *EXISTING_ROWS[1:],
        ("d", MONDAY, 4),
    ]


def test_merge_stays_idempotent_after_many_commits(spark, keyed, rows):
    def merge(label):
        keyed.merge(
            rows(("a", MONDAY, 10)), partial(add_up, keys=["id", "day"]), label=label
        )

    merge("first")
    merge(SequencedCommit("stream", 0))
    # Simulate 5,000 more named batches and 5,000 more streaming micro-batches.
    current = keyed.version()
    simulated = replace(
        current,
        number=current.number + 1,
        names=[*current.names, *map(str, range(5000))],
        marks={"stream": 5000},
    )
    files.create_file(
        spark,
        f"{keyed.path}/_versions/{simulated.number}.json",
        json.dumps(asdict(simulated)).encode(),
    )
    for label in [
        SequencedCommit("stream", 5001),
        "first",
        SequencedCommit("stream", 0),
        SequencedCommit("stream", 5001),
        SequencedCommit("other", 0),
    ]:
        merge(label)
    assert collect_sorted_tuples(keyed.read())[0] == ("a", MONDAY, 41)
    assert keyed.version().marks == {"stream": 5001, "other": 0}


def test_partition_is_compacted_after_many_small_inserts(
    spark, keyed, rows, monkeypatch
):
    monkeypatch.setattr("millrace.sources.keyed.MOST_FOLDERS", 3)
    new_rows = [(key, MONDAY, 0) for key in "uvwxyz"]
    for row in new_rows:
        keyed.insert(rows(row))
    reopened = KeyedTable(spark, keyed.path, SCHEMA, ["id"])
    assert collect_sorted_tuples(reopened.read()) == EXISTING_ROWS + new_rows
    assert len(reopened.version().folders[str(MONDAY)]) == 1


def test_first_version_includes_initial_rows(spark, tmp_path, rows):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["id"],
        split_by="day",
        period="month",
        initial=rows(*EXISTING_ROWS[:2]),
    )
    table.insert(rows(EXISTING_ROWS[2]))
    assert (
        collect_sorted_tuples(KeyedTable(spark, str(tmp_path), SCHEMA, ["id"]).read())
        == EXISTING_ROWS
    )
    assert table.unused_folders() == []


@pytest.mark.parametrize("keep_vanished", [False, True])
def test_summary_refreshes_incrementally_across_multiple_commits(
    spark, tmp_path, keyed, rows, keep_vanished
):
    summary = KeyedTable(
        spark,
        str(tmp_path / "summary"),
        "day date, count bigint",
        ["day"],
        split_by="day",
    )

    def refresh():
        refresh_summary(
            keyed,
            summary,
            lambda df: df.groupBy("day").count(),
            keep_vanished=keep_vanished,
        )

    refresh()
    keyed.upsert(rows(("a", TUESDAY, 1)))
    keyed.upsert(rows(("d", TUESDAY, 1)))
    refresh()
    assert collect_sorted_tuples(summary.read()) == [(MONDAY, 1)] * keep_vanished + [
        (TUESDAY, 3),
        (WEDNESDAY, 1),
    ]
    assert summary.version().changed_in[str(WEDNESDAY)] == 1


def test_daily_table_overwrites_only_specified_partitions(spark, tmp_path, rows):
    table = DailyTable(spark, str(tmp_path / "daily"), SCHEMA, "day")
    assert table.read().count() == 0
    table.append(rows(*EXISTING_ROWS))
    table.replace_days_present(rows())
    assert collect_sorted_tuples(table.read()) == EXISTING_ROWS
    table.replace_days(rows(("z", MONDAY, 9)), [MONDAY, TUESDAY])
    assert collect_sorted_tuples(table.read()) == [EXISTING_ROWS[2], ("z", MONDAY, 9)]
    table.replace_days(
        rows(*EXISTING_ROWS).repartition(2).filter("value > 3"), [MONDAY]
    )
    assert collect_sorted_tuples(table.read()) == [EXISTING_ROWS[2]]
    assert all(
        f"day={WEDNESDAY}" in path for path in table.read_days([WEDNESDAY]).inputFiles()
    )


def test_append_audit_preserves_earlier_runs(spark, tmp_path, rows):
    append_audit(rows(*EXISTING_ROWS), str(tmp_path), utc(2026, 5, 1))
    assert collect_sorted_tuples(
        append_audit(rows(EXISTING_ROWS[0]), str(tmp_path), utc(2026, 5, 2))
    ) == [EXISTING_ROWS[0]]
    assert spark.read.parquet(str(tmp_path)).count() == 4


@pytest.fixture
def published(spark):
    database = Database.in_memory(spark)
    return DatabaseTable(
        spark,
        database,
        "mart",
        {"id": "VARCHAR(20)", "day": "DATE", "value": "DECIMAL(8,2)"},
        ["id"],
    )


def test_database_upsert_replaces_by_key_and_deduplicates_staged_rows(published, rows):
    published.upsert(rows())
    assert published.read("day").count() == 0
    published.upsert(rows(("", MONDAY, 1), ("Köln 😀", MONDAY, 2)))
    published.upsert(
        rows(("", WEDNESDAY, 5), ("", WEDNESDAY, 5)).withColumn(
            "value", col("value") / 4
        )
    )
    assert collect_sorted_tuples(published.read("day")) == [
        ("", WEDNESDAY, Decimal("1.25")),
        ("Köln 😀", MONDAY, Decimal("2.00")),
    ]


def test_failed_database_upsert_is_rolled_back(published, rows):
    published.upsert(rows(*EXISTING_ROWS))
    with pytest.raises(Exception, match="duplicate key"):
        published.upsert(rows(("a", MONDAY, 7), ("b", MONDAY, 8), ("b", MONDAY, 9)))
    assert collect_sorted_tuples(published.read("day")) == EXISTING_ROWS


def test_rejects_sql_injection_in_table_name(spark, published):
    with pytest.raises(ValueError, match="no plain table name"):
        DatabaseTable(
            spark,
            published.database,
            "mart; DROP TABLE mart",
            published.columns,
            published.keys,
        )


def test_database_is_configured_from_session_settings(spark):
    session = spark.newSession()
    assert Database.from_settings(session) is None
    # The URL and credentials are dummy test values.
    dummy_config = {
        "url": "jdbc:example:marts",
        "user": "reader",
        "password": "made-up",
        "connections": "2",
    }
    for name, value in dummy_config.items():
        session.conf.set(f"spark.millrace.database.{name}", value)
    database = Database.from_settings(session)
    assert database == Database(
        "jdbc:example:marts", {"user": "reader", "password": "made-up"}, 2
    )
    assert "made-up" not in repr(database)
