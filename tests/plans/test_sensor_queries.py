"""Test the sensor queries on full tables against reference SQL."""

import numpy as np
import pytest

from millrace.plans.sensors import queries, sql
from tests.support import collect_records, run_sql


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    _, rows = run_sql(
        f"SELECT site, list(temperature_c) FROM ({sql.CLEAN_READINGS}) GROUP BY 1",
        data_dir,
    )
    temperatures = {site: np.array(values) for site, values in rows}
    result = collect_records(queries.site_percentiles(spark, data_dir))
    assert {row["site"]: row["readings_count"] for row in result} == {
        s: len(v) for s, v in temperatures.items()
    }
    for row in result:
        values = temperatures[row["site"]]
        for column, quantile in [("p50_c", 0.5), ("p95_c", 0.95), ("p99_c", 0.99)]:
            assert row[column] in values
            assert (values < row[column]).mean() <= quantile + 0.002
            assert (values <= row[column]).mean() >= quantile - 0.002


def test_approx_distinct_sensor_counts_are_within_tolerance(spark, data_dir):
    _, readings = run_sql(
        f"SELECT recorded_at::DATE, sensor_id FROM ({sql.CLEAN_READINGS})", data_dir
    )
    result = collect_records(queries.active_count_estimate(spark, data_dir))
    assert sorted(row["reading_date"] for row in result) == sorted(
        {day for day, _ in readings}
    )
    for row in result:
        assert row["readings_count"] == sum(
            day == row["reading_date"] for day, _ in readings
        )
        for column, window_days in [("sensors_day", 1), ("sensors_7_days", 7)]:
            exact_count = len(
                {
                    sensor
                    for day, sensor in readings
                    if 0 <= (row["reading_date"] - day).days < window_days
                }
            )
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)
