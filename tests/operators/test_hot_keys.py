"""Operators that split hot keys, run with small block sizes and compared with sequential reference implementations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc

from millrace.operators.balances import find_rejected_movements
from millrace.operators.nesting import join_concatenated_pages, nest_in_pages
from millrace.operators.ordering import (
    number_rows,
    number_within_key,
    split_hot_keys,
    with_previous_non_null,
)
from millrace.operators.unique import enforce_unique_keys
from millrace.session import settings
from millrace.sources.datasets import from_records
from tests.support import collect_sorted_tuples


@pytest.fixture(autouse=True)
def many_partitions(spark):
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, no_coalesce_conf):
        yield


def make_skewed_rows(values: list, count: int = 240) -> list[tuple]:
    """Return (key, order, value) rows sorted by order, with about half of them on one hot key."""
    rng = random.Random(7)
    keys = ["hot"] * 12 + ["warm"] * 4 + list("abcdefgh")
    sort_keys = sorted(rng.sample(range(10**12), count))
    return [(rng.choice(keys), order, rng.choice(values)) for order in sort_keys]


def make_shuffled_df(spark, rows: list[tuple], schema: str):
    return from_records(spark, random.Random(1).sample(rows, len(rows)), schema)


def test_rows_are_numbered_across_partitions(spark):
    rows = make_skewed_rows([None, 1, 2])
    df = make_shuffled_df(spark, rows, "key string, n bigint, value int")
    numbered_df = number_rows(df, [desc("key"), "n"], "position", start=0)
    expected = sorted(rows, key=lambda row: row[0], reverse=True)
    assert collect_sorted_tuples(numbered_df, "position", "n") == list(
        enumerate(n for _, n, _ in expected)
    )
    assert number_rows(df.limit(0), ["n"], "position").count() == 0


@pytest.mark.parametrize("listed_keys", [1, 2])
def test_hot_key_blocks_do_not_exceed_row_limit(spark, monkeypatch, listed_keys):
    monkeypatch.setattr("millrace.operators.ordering.LISTED_KEYS", listed_keys)
    rows = make_skewed_rows([1])
    regular_df, hot_df = split_hot_keys(
        make_shuffled_df(spark, rows, "key string, n bigint, value int"),
        "key",
        ["n"],
        20,
    )
    assert sorted(
        collect_sorted_tuples(regular_df) + collect_sorted_tuples(hot_df.drop("block"))
    ) == sorted(rows)
    assert (
        max(
            Counter(
                collect_sorted_tuples(regular_df, "key")
                + collect_sorted_tuples(hot_df, "key", "block")
            ).values()
        )
        <= 20
    )


def test_rows_are_numbered_within_each_key(spark):
    rows = make_skewed_rows([1])
    key_counts = Counter()
    expected = [(n, key_counts.update([key]) or key_counts[key]) for key, n, _ in rows]
    df = make_shuffled_df(spark, rows, "key string, n bigint, value int")
    assert (
        collect_sorted_tuples(
            number_within_key(df, "key", ["n"], "place", 20), "n", "place"
        )
        == expected
    )


def test_previous_non_null_value_propagates_across_all_null_blocks(spark):
    rows = make_skewed_rows([None] * 25 + [1, 2])
    last_non_null = {}
    expected = []
    for key, n, value in rows:
        expected.append((n, last_non_null.get(key)))
        last_non_null[key] = value or last_non_null.get(key)
    df = make_shuffled_df(spark, rows, "key string, n bigint, value int")
    assert (
        collect_sorted_tuples(
            with_previous_non_null(df, "key", "n", "value", "previous", 8),
            "n",
            "previous",
        )
        == expected
    )


def test_pagination_preserves_all_entries_in_order(spark):
    rows = make_skewed_rows([None, 1, 2])
    values_by_key = defaultdict(list)
    for key, _, value in rows:
        values_by_key[key].append(value)
    args = (
        make_shuffled_df(spark, rows, "key string, n bigint, value int"),
        "key",
        ["n"],
        col("value"),
        "values",
    )
    pages = [
        (key, i // 7 + 1, values[i : i + 7])
        for key, values in values_by_key.items()
        for i in range(0, len(values), 7)
    ]
    paged_df = nest_in_pages(*args, page_rows=7, block_rows=20)
    assert collect_sorted_tuples(paged_df) == sorted(pages)
    parents_df = from_records(spark, zip(["a", "hot", "lonely"]), "key string")
    joined_df = join_concatenated_pages(parents_df, paged_df, "key", "values")
    assert collect_sorted_tuples(joined_df) == [
        ("a", values_by_key["a"]),
        ("hot", values_by_key["hot"]),
        ("lonely", None),
    ]


@pytest.mark.parametrize(
    ("amounts", "opening"),
    [
        ([-1, -1, -3, 5, 0], 4),
        ([-3], 110),
        ([2], 31),
        ([-60, 70, -10, 1], 50),
        ([0, 1, -1], -2),
    ],
    ids=["hovering", "selling out", "filling up", "wild", "starting below"],
)
def test_rejected_movements_match_sequential_processing(spark, amounts, opening):
    rows = make_skewed_rows(amounts)
    balances = dict.fromkeys(["hot", "warm", *"abcdef"], opening)
    expected = []
    opening_balances = from_records(
        spark, balances.items(), "key string, opening bigint"
    )
    for key, order, amount in rows:
        if key in balances and 0 <= balances[key] + amount <= 120:
            balances[key] += amount
        elif key in balances:
            expected.append((order,))
    movements = make_shuffled_df(spark, rows, "key string, order bigint, amount bigint")
    assert (
        collect_sorted_tuples(
            find_rejected_movements(movements, opening_balances, 0, 120, block_rows=24)
        )
        == expected
    )


CHAIN_EDGES = [(f"id{n // 2}", f"mail{(n + 1) // 2}") for n in range(150)]
SKEWED_EDGES = [
    (f"id{random.Random(n).randrange(60) if n % 3 else 0}", f"mail{n * n % 53}")
    for n in range(150)
]


@pytest.mark.parametrize("claims", [CHAIN_EDGES, SKEWED_EDGES], ids=["chain", "tangle"])
@pytest.mark.parametrize("stretch_rows", [40, 1000])
def test_enforce_unique_keys_matches_sequential_inserts(spark, claims, stretch_rows):
    rows = [(order, *keys) for order, keys in enumerate(claims)]
    used_keys = set()
    expected = []
    for order, *keys in rows:
        if used_keys.isdisjoint(keys):
            used_keys.update(keys)
            expected.append((order, *keys))
    df = make_shuffled_df(spark, rows, "n bigint, id string, mail string")
    assert (
        collect_sorted_tuples(
            enforce_unique_keys(df, ["id", "mail"], "n", stretch_rows)
        )
        == expected
    )
