"""Locate and download daily feed files from a URL or path template."""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator, Mapping
from datetime import date, timedelta
from http import HTTPStatus

import pyarrow as pa
from pyspark.sql import SparkSession

from millrace.session import scratch_folder
from millrace.sources import files
from millrace.sources.datasets import from_records

WEB_SCHEMES = ("http", "https")
PARALLEL_DOWNLOADS = 16
TIMEOUT_SECONDS = 300


def resolve_daily_paths(
    spark: SparkSession, template: str, days: Iterable[date]
) -> dict[date, str]:
    """Return a Spark-readable path for each of ``days`` that is available in the feed.

    In ``template``, ``{start}`` is the requested day and ``{end}`` is the next day; both accept
    date formats, as in ``{start:%Y/%m/%d}``. HTTP(S) URLs are downloaded to the shared directory.
    """
    locations = {
        day: template.format(start=day, end=day + timedelta(days=1)) for day in days
    }
    if urllib.parse.urlsplit(template).scheme in WEB_SCHEMES:
        locations = download(spark, locations, scratch_folder(spark, "downloads"))
    return {day: path for day, path in locations.items() if files.exists(spark, path)}


def download(
    spark: SparkSession, urls: Mapping[date, str], folder: str
) -> dict[date, str]:
    """Stream each day's UTF-8 text into ``folder`` on the executors and return the partition paths by day.

    An HTTP 404 or an empty response creates no partition for that day. Any other
    error fails the task, which Spark retries.
    """

    def fetch_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in (row for batch in batches for row in batch.to_pylist()):
            try:
                response = urllib.request.urlopen(
                    request["url"], timeout=TIMEOUT_SECONDS
                )
            except urllib.error.HTTPError as error:
                if error.code == HTTPStatus.NOT_FOUND:
                    continue
                raise
            with response:
                for chunk_index, lines in enumerate(
                    iter(lambda: response.readlines(1 << 20), [])
                ):
                    text = b"".join(lines).decode().removesuffix("\n")
                    yield pa.record_batch(
                        {
                            "day": [request["day"]],
                            "chunk": [chunk_index],
                            "text": [text],
                        }
                    )

    requests = from_records(spark, urls.items(), "day date, url string").repartition(
        PARALLEL_DOWNLOADS
    )
    chunks = requests.mapInArrow(fetch_chunks, "day date, chunk bigint, text string")
    writer = chunks.sortWithinPartitions("day", "chunk").drop("chunk").write
    writer.option("maxRecordsPerFile", 0).partitionBy("day").text(folder)
    return {day: f"{folder}/day={day}" for day in urls}
