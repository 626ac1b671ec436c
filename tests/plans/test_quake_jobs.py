"""Tests for the earthquake jobs using a small CSV feed."""

from datetime import date
from functools import partial

import pytest

from millrace.plans.quakes import store
from millrace.plans.quakes.feed import FIELDS, HEADER, ArchivedFeed, CsvFeed
from millrace.plans.quakes.marts import audit_feed
from millrace.plans.quakes.store import QuakeStore
from millrace.sources.datasets import from_dicts
from tests.support import stopped_after, collect_sorted_tuples, utc

FIRST, SECOND, THIRD, END = (date(2026, 3, day) for day in (20, 21, 22, 23))


@pytest.fixture
def feed(spark, tmp_path):
    return CsvFeed(spark, f"{tmp_path}/from-{{start}}.csv")


@pytest.fixture
def tables(spark, tmp_path):
    return QuakeStore(spark, str(tmp_path / "store"), str(tmp_path / "lake"))


@pytest.fixture
def serve(tmp_path):
    def write_feed_file(day, *magnitudes, event_date=None):
        events = [
            {"time": f"{event_date or day}T23:30:00Z", "mag": mag} for mag in magnitudes
        ]
        lines = [
            HEADER,
            *([event.get(name, "") for name in HEADER] for event in events),
        ]
        (tmp_path / f"from-{day}.csv").write_text("\n".join(map(",".join, lines)))

    return write_feed_file


@pytest.fixture
def run(spark, tmp_path, feed):
    return partial(
        store.run,
        spark,
        feed.address,
        str(tmp_path / "lake"),
        str(tmp_path / "store"),
        FIRST,
        END,
    )


@pytest.mark.parametrize("last_step", ["land", "load_landed", "publish_means"])
def test_rerun_after_failure_loads_each_day_exactly_once(run, serve, tables, last_step):
    serve(FIRST, "1.0", "2.0", "")
    serve(THIRD, "9", event_date=FIRST)
    with stopped_after(QuakeStore, last_step):
        run(days_per_load=1)
    assert collect_sorted_tuples(run()) == [
        (FIRST, 3, 3, 1.5),
        (SECOND, 0, None, None),
        (THIRD, 1, None, None),
    ]
    assert tables.operational.read().count() == 4


def test_incremental_run_fetches_only_missing_days(run, serve):
    serve(FIRST, "1")
    run()
    serve(FIRST, "7", "7")
    serve(SECOND, "")
    assert collect_sorted_tuples(run())[:2] == [
        (FIRST, 1, 1, 1.0),
        (SECOND, 1, 1, None),
    ]


def test_load_requires_landed_data_and_overwrites_unless_appending(feed, serve, tables):
    with pytest.raises(FileNotFoundError, match=str(FIRST)):
        tables.load_landed([FIRST])
    serve(FIRST, "1")
    tables.land(feed.fetch([FIRST]))
    for append, expected_rows in [(False, 1), (True, 2), (False, 1)]:
        tables.load_landed([FIRST], append=append)
        assert tables.operational.read().count() == expected_rows


def test_empty_or_unparseable_day_preserves_existing_mart_row(feed, serve, tables):
    def load_and_publish():
        tables.load(feed.fetch([FIRST, SECOND, THIRD]))
        return tables.publish_means(tables.daily_figures([FIRST, SECOND, THIRD]))

    for day in (FIRST, SECOND, THIRD):
        serve(day, "1")
    assert load_and_publish() == []
    serve(FIRST)
    serve(SECOND, "2", "M2.5")
    serve(THIRD, "3")
    assert load_and_publish() == [SECOND]
    assert collect_sorted_tuples(tables.mean_mart.read()) == [
        (FIRST, 1.0),
        (SECOND, 1.0),
        (THIRD, 3.0),
    ]


def test_backfill_does_not_rewrite_existing_partitions(feed, serve, tables):
    serve(FIRST, "1")
    tables.land(feed.fetch([FIRST]))
    existing_files = tables.lake.read().inputFiles()
    serve(FIRST, "1", "2")
    serve(THIRD, "3")
    for state in ("backfilled", "present"):
        report = tables.backfill(feed, [FIRST, SECOND, THIRD]).drop("fetched_at")
        assert collect_sorted_tuples(report) == [
            (FIRST, "present", 1),
            (SECOND, "unavailable", 0),
            (THIRD, state, 1),
        ]
    assert tables.lake.read_days([FIRST]).inputFiles() == existing_files


def test_scan_skips_files_outside_date_range(tmp_path, feed, serve):
    serve(SECOND, " 1e0", "inf")
    for day in (FIRST, THIRD):
        (tmp_path / f"from-{day}.csv").write_text("no header")
    assert collect_sorted_tuples(feed.scan(SECOND, THIRD), "feed_date", "mag") == [
        (SECOND, None),
        (SECOND, 1.0),
    ]


def test_republish_prunes_partitions_and_includes_late_arriving_events(
    spark, tmp_path, feed, serve, tables
):
    late_load_date = date(2026, 4, 20)
    for day in (FIRST, SECOND, THIRD):
        serve(day, "1")
    tables.load(feed.fetch([FIRST, SECOND, THIRD]))
    tables.publish(tables.daily_figures())
    serve(late_load_date, "3", event_date=FIRST)
    serve(THIRD, "9", "9")
    tables.load(feed.fetch([THIRD, late_load_date]))
    scanned_partitions = {
        path.split("/")[-2] for path in tables.daily_figures([FIRST]).inputFiles()
    }
    assert scanned_partitions == {f"load_date={FIRST}", f"load_date={late_load_date}"}
    assert collect_sorted_tuples(
        store.republish(spark, str(tmp_path / "store"), FIRST, SECOND)
    ) == [
        (FIRST, 2, 2.0, "published"),
        (SECOND, 1, 1.0, "kept"),
        (THIRD, 1, 1.0, "kept"),
    ]


def make_feed_archive(spark, *records):
    """Build a feed DataFrame from (feed date, fetch hour on April 1st, fields) tuples."""
    rows = [
        {"feed_date": day, "fetched_at": utc(2026, 4, 1, hour)} | fields
        for day, hour, fields in records
    ]
    return from_dicts(
        spark,
        rows,
        f"feed_date date, fetched_at timestamp, {' string, '.join(FIELDS)} string",
    )


def test_replay_yields_downloads_of_same_day_separately_in_fetch_order(spark):
    archive_df = make_feed_archive(
        spark,
        *((FIRST, hour, {"id": f"e{hour}"}) for hour in (3, 0, 4, 1, 2)),
        (SECOND, 9, {"id": "x"}),
    )
    batches = [
        (downloads.days, collect_sorted_tuples(downloads.rows, "id"))
        for downloads in ArchivedFeed(archive_df).replay()
    ]
    assert batches == [
        ([FIRST, SECOND], [("e0",), ("x",)]),
        *(([FIRST], [(f"e{n}",)]) for n in range(1, 5)),
    ]


def test_merge_keeps_latest_revision_when_fetched_out_of_order(spark, tables):
    newer = {"id": "a", "updated": "2026-03-22", "mag": "2"}
    older = {"id": "a", "updated": "2026-03-21", "mag": "1"}
    tables.merge_events(
        make_feed_archive(
            spark, (FIRST, 0, newer), (FIRST, 0, {"id": "b", "mag": "5"})
        ),
        "early",
    )
    tables.merge_events(
        make_feed_archive(
            spark,
            (FIRST, 1, older),
            (FIRST, 1, {"id": "b", "mag": "6"}),
            (FIRST, 1, {}),
        ),
        "late",
    )
    assert collect_sorted_tuples(
        tables.events.read(), "id", "mag", "listing_count"
    ) == [("a", "2", 2), ("b", "6", 2)]


def test_download_overwrites_mart_date_only_if_it_has_events_on_that_date(
    spark, tables
):
    def make_event(day, hour, mag, event_date=None):
        return day, hour, {"time": str(event_date or day), "mag": mag}

    tables.refresh_download_mart(
        make_feed_archive(spark, make_event(FIRST, 0, "1"), make_event(SECOND, 0, "2"))
    )
    second_batch = (
        make_event(FIRST, 1, "3"),
        make_event(FIRST, 1, "4"),
        make_event(SECOND, 1, "9", THIRD),
    )
    tables.refresh_download_mart(make_feed_archive(spark, *second_batch))
    assert collect_sorted_tuples(
        tables.download_mart.read(), "date", "event_count", "avg_mag"
    ) == [(FIRST, 2, 3.5), (SECOND, 1, 2.0)]


def test_audit_counts_data_quality_violations(spark):
    events = [
        *[{"id": "a", "time": str(FIRST), "mag": "1"}] * 3,
        {"id": "", "time": "noon", "mag": "M2"},
        {"id": "b", "mag": "big"},
        {"id": "c", "time": f"{FIRST}T23:30:00-01:00", "mag": ""},
    ]
    results = audit_feed(
        make_feed_archive(spark, *((FIRST, 0, fields) for fields in events))
    )
    assert collect_sorted_tuples(results, "check_name", "metric_value") == [
        ("duplicate_event_ids", 1),
        ("null_key_fields", 2),
        ("outside_feed_date", 1),
        ("unreadable_mag", 2),
        ("unreadable_time", 1),
    ]
