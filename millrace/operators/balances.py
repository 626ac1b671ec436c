"""Running balances that reject any movement that would breach a balance limit.

Each rejection depends on all earlier rejections, so a window function cannot express this.
Instead, each key's movements are replayed in order, in blocks of bounded size.
"""

from __future__ import annotations

import itertools
from contextlib import closing

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    transform,
)

from millrace.operators.ordering import BLOCK_ROWS, split_hot_keys
from millrace.session import IterationMaterialiser, staged

BLOCK_KEYS = ["key", "block"]
REPLAY_SCHEMA = (
    "closing bigint, refused array<int>, net bigint, dip bigint, peak bigint"
)


def find_rejected_movements(
    movements: DataFrame,
    opening_balances: DataFrame,
    min_balance: int,
    max_balance: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``order`` of every movement that would leave its key's balance outside the limits.

    ``movements`` has ``key``, a unique ``order`` and ``amount``; ``opening_balances`` has ``key`` and
    ``opening``. All must be non-null. Movements for a key without an opening balance are ignored.
    """
    regular_df, hot_df = split_hot_keys(movements, "key", ["order"], block_rows)
    histories = regular_df.groupBy("key").agg(
        _collect_sorted_movements(),
        F.sum(least("amount", lit(0))).alias("outflow"),
        F.sum(greatest("amount", lit(0))).alias("inflow"),
    )
    may_breach_limits = (col("opening") + col("outflow") < min_balance) | (
        col("opening") + col("inflow") > max_balance
    )
    at_risk_df = (
        histories.join(opening_balances, "key")
        .where(may_breach_limits)
        .withColumn("start", col("opening"))
    )
    rejected_df = _replay(at_risk_df, min_balance, max_balance).select("refused")
    if hot_df is not None:
        rejected_df = rejected_df.union(
            _replay_until_converged(
                hot_df, opening_balances, min_balance, max_balance
            ).select("refused")
        )
    return rejected_df.select(explode("refused").alias("order"))


def _collect_sorted_movements() -> Column:
    return sort_array(collect_list(struct("order", "amount"))).alias("movements")


def _replay(blocks: DataFrame, min_balance: int, max_balance: int) -> DataFrame:
    """Apply each row's ``movements`` to its ``start`` balance.

    Adds the ``closing`` balance and ``refused``, the ``order`` values of the rejected movements.
    ``net``, ``dip`` and ``peak`` are the final, minimum and maximum running totals assuming no rejections.
    """

    def replay_block(balance: int, amounts: list[int]) -> tuple:
        rejected_indices = []
        for index, amount in enumerate(amounts):
            if min_balance <= balance + amount <= max_balance:
                balance += amount
            else:
                rejected_indices.append(index)
        running_totals = list(itertools.accumulate(amounts))
        return (
            balance,
            rejected_indices,
            running_totals[-1],
            min(running_totals),
            max(running_totals),
        )

    @pandas_udf(REPLAY_SCHEMA)
    def replay(start_balances: pd.Series, amounts: pd.Series) -> pd.DataFrame:
        results = [
            replay_block(int(start), block.tolist())
            for start, block in zip(start_balances, amounts)
        ]
        return pd.DataFrame(
            results, columns=["closing", "refused", "net", "dip", "peak"]
        )

    # Mark the UDF as nondeterministic so Spark does not duplicate it in filters inferred from its result.
    replayed_df = blocks.withColumn(
        "result", replay.asNondeterministic()("start", "movements.amount")
    )
    rejected_orders = transform(
        "refused", lambda index: col("movements")[index]["order"]
    )
    return (
        replayed_df.select("*", "result.*")
        .withColumn("refused", rejected_orders)
        .drop("movements", "result")
    )


def _replay_until_converged(
    hot_df: DataFrame, opening_balances: DataFrame, min_balance: int, max_balance: int
) -> DataFrame:
    """Replay all hot-key blocks in parallel from estimated start balances until the estimates converge.

    Once every block starts at the previous block's closing balance, the result matches a sequential pass.
    Each iteration finalises at least one more block per key. Two or three are usually enough: a balance
    that stays within the limits only shifts by a constant, and one that hits a limit tends to become
    independent of its start.
    """
    replay_materialiser = IterationMaterialiser(hot_df.sparkSession)
    with staged(
        hot_df.groupBy(*BLOCK_KEYS).agg(_collect_sorted_movements())
    ) as blocks, closing(
        IterationMaterialiser(hot_df.sparkSession)
    ) as start_materialiser:
        start_balances = (
            blocks.select(*BLOCK_KEYS)
            .join(opening_balances, "key")
            .withColumn("start", col("opening"))
        )
        replayed_df = replay_materialiser.hand_over(
            _replay(blocks.join(start_balances, BLOCK_KEYS), min_balance, max_balance)
        )
        while not (
            start_balances := start_materialiser.hand_over(
                _correct_start_balances(replayed_df, min_balance, max_balance)
            )
        ).isEmpty():
            recomputed_df = _replay(
                blocks.join(start_balances, BLOCK_KEYS), min_balance, max_balance
            )
            replayed_df = replay_materialiser.hand_over(
                replayed_df.join(start_balances, BLOCK_KEYS, "left_anti").unionByName(
                    recomputed_df
                )
            )
    return replayed_df


def _correct_start_balances(
    replayed_df: DataFrame, min_balance: int, max_balance: int
) -> DataFrame:
    """Propagate each key's balance through its block summaries and return the blocks whose start changed."""

    def estimate_closing_balance(block, start: int) -> int:
        if start == block.start:
            return block.closing
        if min_balance <= start + block.dip and start + block.peak <= max_balance:
            return start + block.net
        # The remaining cases are estimates, which the next replay verifies.
        if block.refusals == 0:
            return min(max(start + block.net, min_balance), max_balance)
        return start if block.closing == block.start else block.closing

    def propagate_balances(summaries: pd.DataFrame) -> pd.DataFrame:
        summaries = summaries.sort_values("block")
        start_balances = [summaries["opening"].iloc[0]]
        for block in summaries.iloc[:-1].itertuples():
            start_balances.append(estimate_closing_balance(block, start_balances[-1]))
        return summaries.assign(start=start_balances).loc[
            summaries["start"] != start_balances, ["key", "block", "opening", "start"]
        ]

    summaries_df = replayed_df.withColumn("refusals", size("refused")).drop("refused")
    return summaries_df.groupBy("key").applyInPandas(
        propagate_balances, replayed_df.select(*BLOCK_KEYS, "opening", "start").schema
    )
