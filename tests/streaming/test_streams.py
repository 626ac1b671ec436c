"""Tests for the streaming jobs, using small micro-batches and crashes injected between writes.

All messages and documents, including the malformed ones, are synthetic test data.
"""

import json
import random
from datetime import date, timedelta
from functools import partial

import pytest

from millrace.plans.classifier.experiments import Experiment
from millrace.plans.classifier.samples import SAMPLE_SCHEMA, score_new_samples, train
from millrace.plans.shop.collections import CARTS, ORDERS
from millrace.plans.shop.store import Shop
from millrace.sources.datasets import from_records
from millrace.sources.keyed import KeyedTable
from millrace.streaming import weather
from millrace.streaming.batches import Pace, read_parquet_stream, run_batches
from millrace.streaming.carts import (
    apply_with_expiry,
    select_cart_updates,
    consume_cart_updates,
)
from millrace.streaming.orders import OrderIngestor
from millrace.streaming.quakes import LISTING_SCHEMA, StreamingQuakeStats
from millrace.streaming.scoring import score_sample_stream
from millrace.streaming.sensors import LINE_SCHEMA, StreamingReadingStore
from millrace.streaming.topics import (
    MESSAGE_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.shop_documents import make_inbox_df, order, make_updates_df
from tests.support import (
    get_final_plan,
    collect_records,
    stopped_after,
    collect_sorted_tuples,
    utc,
)

NOON = utc(2026, 4, 28, 12)
MONDAY = date(2026, 4, 6)
TUESDAY = date(2026, 4, 7)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "arrivals")


@pytest.fixture
def arrive(folder):
    return lambda df: df.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def send(spark, arrive):
    def send_messages(
        payloads: dict,
        partition: int = 0,
        key: str | None = "station",
        produced_at=NOON,
    ):
        arrive(
            from_records(
                spark,
                [
                    (partition, offset, key, produced_at, payload)
                    for offset, payload in payloads.items()
                ],
                MESSAGE_SCHEMA,
            )
        )

    return send_messages


def make_forecast_json(celsius) -> str:
    return json.dumps({"current": {"temperature_2m": celsius}})


@pytest.mark.parametrize("outputs_written", [1, 2])
def test_replayed_batch_does_not_duplicate_conversions_or_rejects(
    spark, tmp_path, folder, send, outputs_written
):
    source, sink, rejects = (
        FolderTopic(spark, str(tmp_path / name)) for name in (folder, "sink", "rejects")
    )
    convert = partial(
        weather.convert, source, sink, rejects, "converter", str(tmp_path / "progress")
    )
    send(
        {
            1: make_forecast_json(0),
            3: make_forecast_json(-40.0),
            4: "{",
            5: make_forecast_json(None),
        },
        key=None,
    )
    with stopped_after(FolderTopic, "publish", outputs_written):
        convert()
    send({8: make_forecast_json(21.6), 9: make_forecast_json("21.6")})
    convert()
    assert collect_sorted_tuples(weather.unpack_conversions(sink.read())) == [
        (0, 1, None, 0.0, 32.0, 273.15),
        (0, 3, None, -40.0, -40.0, 233.15),
        (0, 8, "station", 21.6, 70.88, 294.75),
    ]
    reasons = collect_sorted_tuples(
        rejects.read(weather.REJECT_SCHEMA), "msg_offset", "reason"
    )
    assert reasons == [
        (4, "malformed"),
        (5, "missing_temperature"),
        (9, "not_a_number"),
    ]
    assert collect_sorted_tuples(
        weather.consumption_report(sink.read(), rejects.read())
    ) == [(0, 1, 9, 3, 3)]


def test_each_consumer_starts_from_latest_offsets_at_first_run(
    spark, tmp_path, folder, send
):
    def run_consumer(consumer: str):
        sink = FolderTopic(spark, str(tmp_path / consumer))
        weather.follow(
            FolderTopic(spark, folder), sink, consumer, str(tmp_path / "progress")
        )
        return collect_sorted_tuples(sink.read(), "payload")

    send({5: "backlog"})
    assert run_consumer("early") == []
    send({6: "while stopped"})
    assert run_consumer("late") == []
    send({0: "new partition"}, partition=1)
    assert run_consumer("early") == [("new partition",), ("while stopped",)]
    assert run_consumer("late") == [("new partition",)]


def test_consumer_starting_from_latest_does_not_read_backlog_files(
    spark, tmp_path, folder, send
):
    send({1: "backlog"})
    # Deliberately invalid Parquet: reading it would fail the stream.
    (tmp_path / "arrivals" / "unreadable.parquet").write_text("made up")
    sink = FolderTopic(spark, str(tmp_path / "sink"))
    run_consumer = partial(
        weather.follow,
        FolderTopic(spark, folder),
        sink,
        "reader",
        str(tmp_path / "progress"),
    )
    run_consumer()
    send({2: "new"})
    run_consumer()
    assert collect_sorted_tuples(sink.read(), "payload") == [("new",)]


def test_late_messages_are_counted_once_in_their_hourly_window(
    spark, tmp_path, folder, send
):
    hourly_stats = weather.HourlyStatistics(spark, str(tmp_path / "hourly"))
    source = FolderTopic(spark, folder)
    send({1: make_forecast_json(10), 2: "broken"})
    with stopped_after(KeyedTable, "replace"):
        hourly_stats.consume(source)
    send({3: make_forecast_json(0)}, produced_at=NOON + timedelta(days=30))
    send(
        {4: make_forecast_json(20), 5: make_forecast_json(60)},
        produced_at=NOON + timedelta(minutes=59),
    )
    hourly_stats.consume(source, Pace(max_files=1))
    assert collect_sorted_tuples(
        hourly_stats.table.read().drop("msg_key", "sum_celsius")
    ) == [
        (NOON, 3, 10.0, 60.0, 30.0),
        (NOON + timedelta(days=30), 1, 0.0, 0.0, 0.0),
    ]


def test_processing_time_trigger_waits_for_new_data(spark, tmp_path, folder, send):
    seen_offsets = []

    def record_batch_and_send_next(batch_df, _):
        seen_offsets.extend(collect_sorted_tuples(batch_df, "msg_offset"))
        if len(seen_offsets) == 3:
            raise RuntimeError("enough")
        send({len(seen_offsets): None})

    send({0: None})
    trigger = Pace("100 milliseconds")
    with pytest.raises(Exception, match="enough"):
        run_batches(
            read_parquet_stream(spark, folder, MESSAGE_SCHEMA, trigger),
            record_batch_and_send_next,
            str(tmp_path / "saved"),
            trigger,
        )
    assert seen_offsets == [(0,), (1,), (2,)]


def test_batches_run_with_adaptive_execution(spark, tmp_path, folder, send):
    send({1: make_forecast_json(0)})
    plans = []
    messages_df = FolderTopic(spark, folder).subscribe("earliest", "", Pace())
    checkpoint_dir = str(tmp_path / "progress")
    run_batches(
        messages_df,
        lambda batch_df, _: plans.append(get_final_plan(batch_df.distinct())),
        checkpoint_dir,
        Pace(),
    )
    assert "AQEShuffleRead" in plans[0]


def test_messages_map_to_and_from_kafka_records(spark):
    assert open_topic(spark, "kafka://one:9092,two:9092/weather") == KafkaTopic(
        spark, "one:9092,two:9092", "weather"
    )
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = from_kafka_records(
        from_records(spark, [("Köln".encode(), b"{}", 2, 2**40, NOON)], schema)
    )
    assert collect_sorted_tuples(messages_df) == [(2, 2**40, "Köln", NOON, "{}")]
    headers = [
        {"key": "topic_partition", "value": b"2"},
        {"key": "msg_offset", "value": str(2**40).encode()},
    ]
    assert collect_sorted_tuples(to_kafka_records(messages_df.drop("produced_at"))) == [
        ("Köln", "{}", headers)
    ]


def test_correction_removes_stale_aggregate_after_crash(
    spark, tmp_path, folder, arrive
):
    def write_readings(*rows):
        records = [
            (n, MONDAY, reading_id, "S", "Lab", celsius, "40", None, str(day))
            for n, reading_id, celsius, day in rows
        ]
        arrive(from_records(spark, records, LINE_SCHEMA))

    store = StreamingReadingStore(spark, str(tmp_path / "live"))
    write_readings((5, "moved", "1", MONDAY), (6, "kept", "2", TUESDAY))
    store.consume(folder)
    write_readings(
        (7, " moved", "3", TUESDAY),
        (1, "kept", "9", MONDAY),
        (8, "kept", "65535", MONDAY),
        (9, "kept", "x", MONDAY),
    )
    with stopped_after(KeyedTable, "replace"):
        store.consume(folder)
    store.consume(folder)
    assert collect_sorted_tuples(store.fact.read(), "reading_id", "temperature_c") == [
        ("kept", 2),
        ("moved", 3),
    ]
    assert collect_sorted_tuples(store.site_mart.read()) == [
        (TUESDAY, "Lab", 2, 2.5, 40, 0)
    ]
    assert collect_sorted_tuples(store.quarantine(), "temperature_c", "reason") == [
        ("65535", "overflow"),
        ("x", "bad_temperature"),
    ]


def test_duplicate_event_across_batches_is_counted_once(
    spark, tmp_path, folder, arrive
):
    quake_stats = StreamingQuakeStats(spark, str(tmp_path / "live"))
    arrive(
        from_records(
            spark,
            [(str(MONDAY), "1", "a"), (str(MONDAY), "x", None), (None, "5", "b")],
            LISTING_SCHEMA,
        )
    )
    with stopped_after(KeyedTable, "replace"):
        quake_stats.consume(folder)
    second_batch = [
        (str(MONDAY), "2", "a"),
        (str(MONDAY), None, ""),
        (str(TUESDAY), None, "a"),
    ]
    arrive(from_records(spark, second_batch, LISTING_SCHEMA))
    quake_stats.consume(folder)
    assert collect_sorted_tuples(quake_stats.mart.read()) == [
        (MONDAY, 4, 1, 1.5),
        (TUESDAY, 1, 1, None),
    ]


@pytest.mark.parametrize("block_rows", [15, 1000])
def test_batched_cart_updates_match_sequential_updates(spark, block_rows):
    rng = random.Random(3)

    def random_timestamp():
        return rng.choice(
            [None, *(NOON + timedelta(hours=hours) for hours in range(4))]
        )

    carts = {
        f"S{n}": [f"stored {n}", [], random_timestamp(), random_timestamp()]
        for n in range(0, 80, 2)
    }
    existing_df = from_records(
        spark, [(key, *cart) for key, cart in carts.items()], CARTS.schema
    )
    updates = []
    for n in range(300):
        key = f"S{rng.choice([0, rng.randrange(70), rng.randrange(70)])}"
        new_values = [rng.choice([None, None, f"C{n}"]), rng.choice([None, None, []])]
        new_values += [random_timestamp(), rng.choice([None, random_timestamp()])]
        updates.append(
            (
                "carts",
                key,
                dict(
                    zip(["customer_id", "items", "issued_at", "expires_at"], new_values)
                ),
            )
        )
        cart = carts.get(key, [None] * 4)
        if cart[3] and new_values[2] and cart[3] <= new_values[2]:
            cart = [None] * 4
        carts[key] = [old if new is None else new for old, new in zip(cart, new_values)]
    expected = sorted((key, *cart) for key, cart in carts.items())
    assert (
        collect_sorted_tuples(
            apply_with_expiry(
                existing_df,
                select_cart_updates(make_updates_df(spark, *updates)),
                block_rows,
            )
        )
        == expected
    )


def test_replayed_cart_update_does_not_expire_its_own_cart(
    spark, tmp_path, folder, arrive
):
    shop = Shop(spark, str(tmp_path / "shop"))
    shop.table(CARTS).replace(
        from_records(spark, [("S", "C1", None, None, None)], CARTS.schema)
    )
    zero_ttl_update = {"issued_at": NOON, "expires_at": NOON}
    arrive(
        make_updates_df(
            spark,
            ("carts", "S", zero_ttl_update),
            ("orders", "S", {"customer_id": "C2"}),
        )
    )
    with stopped_after(KeyedTable, "replace"):
        consume_cart_updates(shop, folder)
    consume_cart_updates(shop, folder)
    assert collect_sorted_tuples(shop.read(CARTS)) == [("S", "C1", None, NOON, NOON)]


@pytest.mark.parametrize("tables_written", [1, 2])
def test_orders_are_ingested_and_counted_exactly_once(
    spark, tmp_path, folder, arrive, tables_written
):
    ingestor = OrderIngestor(Shop(spark, str(tmp_path / "shop")))
    documents = [order("A", items=[]), order("A"), order("A"), order("B")]
    inbox_df = make_inbox_df(spark, *(("orders", document) for document in documents))
    arrive(inbox_df.filter("line_id < 2"))
    with stopped_after(KeyedTable, "replace", tables_written):
        ingestor.consume(folder)
    arrive(inbox_df.filter("line_id >= 2"))
    ingestor.consume(folder)
    assert collect_sorted_tuples(ingestor.revenue.read()) == [("video", 2, 4, 40)]
    assert collect_sorted_tuples(ingestor.shop.read(ORDERS), "order_id") == [
        ("A",),
        ("B",),
    ]
    assert collect_sorted_tuples(ingestor.refused_lines(), "line_id", "outcome") == [
        (0, "invalid"),
        (2, "duplicate_order_id"),
    ]


def test_streamed_scores_equal_batch_scores(spark, tmp_path, folder, arrive):
    rows = [
        (n, "train" if n < 10 else "new", n % 5 or None, float(n % 3), float(n % 2))
        for n in range(16)
    ]
    samples_df = from_records(spark, rows, SAMPLE_SCHEMA)
    experiment = Experiment(spark, str(tmp_path), "small")
    run = train(samples_df, experiment)
    for batch_filter in ("sample_id < 12", "sample_id >= 12"):
        arrive(samples_df.filter(batch_filter))
        scores_df = score_sample_stream(
            spark, experiment.model_path(run.run_id), folder, str(tmp_path / "scoring")
        )
    assert collect_sorted_tuples(scores_df) == collect_sorted_tuples(
        score_new_samples(run.model, samples_df)
    )
    assert [
        row["sample_id"]
        for row in collect_records(
            scores_df.filter("probability IS NULL").orderBy("sample_id")
        )
    ] == [10, 15]
