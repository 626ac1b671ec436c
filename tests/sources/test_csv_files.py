"""Tests for reading CSV files by column name and resolving daily feeds."""

import csv
import gzip
import io
import random
from datetime import date

import pytest

from millrace.session import settings
from millrace.sources import feed
from millrace.sources.csv_files import MissingColumnsError, read_dated_csv
from millrace.sources.csv_records import UnclosedQuoteError
from tests.hostile import TEXTS
from tests.support import collect_sorted_tuples

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 4, day) for day in (6, 7, 8))


def to_csv_text(rows, line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def write(path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def collect_in_file_order(df, column: str) -> list:
    return [row[column] for row in df.orderBy("line_position").collect()]


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"extra,a\n0,5\n"))
    paths = {
        MONDAY: write(
            tmp_path / "odd name [1] 100%.csv", "\ufeffa,b,a,\r\n1,2,9,9\r\n"
        ),
        TUESDAY: write(tmp_path / "reversed.csv", '"b",extra,a\n4,0,3'),
        WEDNESDAY: str(tmp_path / "packed.csv.gz"),
    }
    df = read_dated_csv(spark, paths, ["a", "b"], strict=False).drop("line_position")
    assert collect_sorted_tuples(df) == [
        (MONDAY, "1", "2", []),
        (TUESDAY, "3", "4", []),
        (WEDNESDAY, "5", None, ["b"]),
    ]


def test_strict_mode_reports_all_missing_columns(spark, tmp_path):
    paths = {
        MONDAY: write(tmp_path / "1.csv", "a,B\n1,2\n"),
        TUESDAY: write(tmp_path / "2.csv", ""),
    }
    with pytest.raises(
        MissingColumnsError, match=r"1.csv lacks b, c; .*2.csv lacks a, b, c"
    ):
        read_dated_csv(spark, paths, ["c", "a", "b"])


def test_missing_file_raises_and_header_only_file_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_dated_csv(spark, {MONDAY: str(tmp_path / "absent.csv")}, ["a"])
    assert (
        read_dated_csv(
            spark, {MONDAY: write(tmp_path / "bare.csv", "a\n")}, ["a"]
        ).count()
        == 0
    )
    assert read_dated_csv(spark, {}, ["a"]).count() == 0


@pytest.mark.parametrize("with_line_breaks", [False, True])
def test_multi_partition_read_preserves_values_and_order(
    spark, tmp_path, with_line_breaks
):
    values = [
        text
        for text in TEXTS
        if text and (with_line_breaks or len(text.splitlines()) == 1)
    ] * 40
    path = write(
        tmp_path / "large.csv",
        to_csv_text([("a", "n"), *zip(values, range(len(values)))]),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_dated_csv(spark, {MONDAY: path}, ["a"])
        assert collect_in_file_order(df, "a") == values
        assert spark.read.text(path).rdd.getNumPartitions() > 1


def read_in_blocks(spark, paths, block_bytes: int) -> list:
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(block_bytes),
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, split_conf):
        df = read_dated_csv(spark, paths, ["a", "b"]).orderBy("line_position")
        return [tuple(row) for row in df.select("file_date", "a", "b").collect()]


# Synthetic, deliberately irregular CSV contents mapped to their expected rows.
IRREGULAR_CSV_CASES = {
    "a,b\r\n1,x\n2,y\n3,z\n": [("1", "x"), ("2", "y"), ("3", "z")],
    "a,b\n1,x\r\n2,y\r3,z": [("1", "x"), ("2", "y"), ("3", "z")],
    "a,b\n\n  \n 1 ,\r\n\r\na,b\n,\n": [(" 1 ", None), ("a", "b"), (None, None)],
    'a,b\n1 5",x\n2,y"\n3,"z"""': [('1 5"', "x"), ("2", 'y"'), ("3", 'z"')],
    'a,b\r\n1,"x\r\ny"\r\n2,"\n\n"\n': [("1", "x\r\ny"), ("2", "\n\n")],
    'a,b\r"1\r",x\r  \n\n2 5",y\na,b\n,': [
        ("1\r", "x"),
        ('2 5"', "y"),
        ("a", "b"),
        (None, None),
    ],
    'a,b\n"""\n"",""\n",""\n"\n","\n"': [('"\n","\n', None), ("\n", "\n")],
}


@pytest.mark.parametrize("block_bytes", [7, 1 << 20])
def test_irregular_csv_parsing_is_independent_of_split_boundaries(
    spark, tmp_path, block_bytes
):
    csv_by_day = {
        date(2026, 1, day): text for day, text in enumerate(IRREGULAR_CSV_CASES, 1)
    }
    paths = {
        day: write(tmp_path / f"{day}.csv", text) for day, text in csv_by_day.items()
    }
    assert read_in_blocks(spark, paths, block_bytes) == [
        (day, *row)
        for day in csv_by_day
        for row in IRREGULAR_CSV_CASES[csv_by_day[day]]
    ]


def test_random_fields_round_trip_across_splits(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        [f"{n}{''.join(rng.choices(',\"\n\r é', k=rng.randrange(6)))}" for _ in "ab"]
        for n in range(400)
    ]
    text = "".join(
        to_csv_text([row], "\r\n").removesuffix("\r\n") + rng.choice(["\n", "\r\n"])
        for row in rows
    )
    actual = read_in_blocks(
        spark, {MONDAY: write(tmp_path / "any.csv", "a,b\n" + text)}, 97
    )
    assert actual == [(MONDAY, *row) for row in rows]


@pytest.mark.parametrize(
    "text", ['a,b\n1 5","x\n2,y\n3,z\n', 'a,b\n1,"x', 'a,b,"c\n1,2,3\n']
)
def test_unclosed_quote_raises(spark, tmp_path, text):
    with pytest.raises(UnclosedQuoteError, match="broken.csv"):
        read_in_blocks(spark, {MONDAY: write(tmp_path / "broken.csv", text)}, 5)


def test_part_files_are_read_in_filename_order(spark, tmp_path):
    write(tmp_path / "day" / "part-1.csv", "a\n1\n")
    write(tmp_path / "day" / "part-2.csv", "b,a\n0,2\n0,3\n")
    write(tmp_path / "day" / "_SUCCESS", "")
    assert collect_in_file_order(
        read_dated_csv(spark, {MONDAY: str(tmp_path / "day")}, ["a"]), "a"
    ) == ["1", "2", "3"]


def test_resolve_daily_paths_skips_missing_days(spark, tmp_path):
    path = write(tmp_path / "0406-to-2026-04-07.csv", "a\n")
    assert feed.resolve_daily_paths(
        spark, f"{tmp_path}/{{start:%m%d}}-to-{{end}}.csv", [MONDAY, TUESDAY]
    ) == {MONDAY: path}


def test_downloads_preserve_content_and_order(spark, tmp_path, monkeypatch):
    values = [f"{number}\n{'é' * 500}" for number in range(3000)]
    write(tmp_path / f"{MONDAY}.csv", to_csv_text([["a"], *zip(values)]))
    write(tmp_path / f"{TUESDAY}.csv", "")
    monkeypatch.setattr(feed, "WEB_SCHEMES", ("file",))
    paths = feed.resolve_daily_paths(
        spark, f"{tmp_path.as_uri()}/{{start}}.csv", [MONDAY, TUESDAY]
    )
    assert list(paths) == [MONDAY]
    assert collect_in_file_order(read_dated_csv(spark, paths, ["a"]), "a") == values
