"""Ingest a stream of order documents and maintain running revenue totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from millrace.operators.merge import add_up
from millrace.plans.shop.collections import ORDERS
from millrace.plans.shop.inserts import INSERTED
from millrace.plans.shop.reports import explode_items, sales_aggregates
from millrace.plans.shop.store import REJECTED_LINE_SCHEMA, Shop
from millrace.plans.shop.validation import INBOX_SCHEMA
from millrace.session import staged
from millrace.sources.keyed import KeyedTable, CommitLabel
from millrace.sources.tables import BatchTable
from millrace.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    read_parquet_stream,
    run_batches,
)

REVENUE_SCHEMA = "category string not null, order_count bigint, units_sold bigint, revenue_eur bigint"


class OrderIngestor:
    """Inserts valid new orders exactly once and maintains their running revenue per category."""

    def __init__(self, shop: Shop):
        self.shop = shop
        self.folder = f"{shop.location}/order_intake"
        self.revenue = KeyedTable(
            shop.spark, f"{self.folder}/revenue", REVENUE_SCHEMA, ["category"]
        )
        self._refused = BatchTable(
            shop.spark, f"{self.folder}/refused", REJECTED_LINE_SCHEMA
        )

    def consume(self, input_dir: str, trigger: Pace = AVAILABLE_NOW) -> None:
        """Ingest inbox lines from ``input_dir``. They must arrive in ``line_id`` order."""
        lines = read_parquet_stream(self.shop.spark, input_dir, INBOX_SCHEMA, trigger)
        run_batches(lines, self.add_batch, f"{self.folder}/progress", trigger)

    def add_batch(self, inbox: DataFrame, label: CommitLabel) -> None:
        """Validate and write one micro-batch.

        Orders are inserted last, so a replay either produces the same validation results, or finds
        the other outputs already committed and has nothing left to insert.
        """
        is_inserted = col("outcome") == INSERTED
        with self.shop.assess(inbox, ORDERS) as lines, staged(lines) as validated:
            orders = validated.filter(is_inserted).select("document.*")
            by_category = explode_items(orders, "order_id").groupBy("category")
            revenue = by_category.agg(
                count_distinct("order_id").alias("order_count"), *sales_aggregates()
            )

            self._refused.add_once(validated.filter(~is_inserted), label)
            self.revenue.merge(
                revenue,
                partial(add_up, keys=self.revenue.keys),
                label=label,
                cache=False,
            )
            self.shop.table(ORDERS).insert(orders)

    def refused_lines(self) -> DataFrame:
        """Return the rejected lines with their text, ``outcome`` and ``bad_fields``."""
        return self._refused.read()
