"""Download files from their publishers, trying each file's candidate URLs in order."""

from __future__ import annotations

import http.client
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    max_by,
    posexplode,
    when,
)

from countyworks.operators.joins import lookup_join

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRST_ERROR_STATUS = 400
# Retryable HTTP status codes.
TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)


class Publishers(Protocol):
    def download(self, requests: DataFrame) -> DataFrame:
        """Fetch one file for each distinct list of URLs in the ``candidates`` column.

        Returns ``candidates``, the first successful ``address``, its ``content``, and ``error``.
        If every URL fails, ``error`` holds the last URL's error, and ``address`` and ``content`` are null.
        """


@dataclass(frozen=True)
class RecordedPublishers:
    """Replays responses from a table of ``address``, ``http_status`` and ``content``, such as a mirror or crawl."""

    responses: DataFrame

    def download(self, requests: DataFrame) -> DataFrame:
        files = requests.select("candidates").distinct()
        attempts = files.select("*", posexplode("candidates").alias("turn", "address"))
        succeeded = col("http_status") < FIRST_ERROR_STATUS
        error = coalesce(
            concat(lit("HTTP "), col("http_status").cast("string")),
            lit("no connection"),
        )
        resolved_urls = (
            lookup_join(
                attempts,
                self.responses.select("address", "http_status"),
                ["address"],
                "left",
            )
            .groupBy("candidates")
            .agg(
                F.min(when(succeeded, col("turn"))).alias("turn"),
                max_by(error, "turn").alias("error"),
            )
            .withColumn("address", get("candidates", "turn"))
        )
        is_resolved = col("address").isNotNull()
        return lookup_join(
            resolved_urls,
            self.responses.select("address", "content"),
            ["address"],
            "left",
        ).select(
            "candidates",
            "address",
            when(is_resolved, coalesce("content", lit(b""))).alias("content"),
            when(~is_resolved, col("error")).alias("error"),
        )


@dataclass(frozen=True)
class WebPublishers:
    """Downloads files over the network on the executors.

    ``connections`` limits the number of concurrent requests. URLs come from messages, so only the listed
    ``schemes`` are allowed. ``opener`` can add authentication or a proxy. On a transient HTTP or connection error,
    a URL is retried after each of the ``retry_delays``, in seconds, before falling back to the next candidate.
    """

    connections: int = 64
    timeout_seconds: float = 60.0
    retry_delays: tuple[float, ...] = (2.0, 30.0)
    schemes: tuple[str, ...] = ("http", "https")
    opener: Callable = urllib.request.urlopen

    def download(self, requests: DataFrame) -> DataFrame:
        fetch_url = partial(
            _fetch_with_retries,
            self.opener,
            self.schemes,
            self.timeout_seconds,
            self.retry_delays,
        )
        arrow_schema = pa.schema(
            {
                "candidates": pa.list_(pa.string()),
                "address": pa.string(),
                "content": pa.binary(),
                "error": pa.string(),
            }
        )

        def download_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for candidates in batch.column("candidates").to_pylist():
                    result = {"error": "no address"}
                    for result in map(fetch_url, candidates):
                        if "content" in result:
                            break
                    # Yield one batch per file so a task holds at most one download in memory.
                    yield pa.RecordBatch.from_pylist(
                        [{"candidates": candidates, **result}], arrow_schema
                    )

        return (
            requests.select("candidates")
            .distinct()
            .repartition(self.connections, "candidates")
            .mapInArrow(
                download_partition,
                "candidates array<string>, address string, content binary, error string",
            )
        )


def _fetch_with_retries(
    opener: Callable,
    schemes: tuple[str, ...],
    timeout: float,
    delays: tuple[float, ...],
    address: str,
) -> dict:
    for delay in (0, *delays):
        time.sleep(delay)
        try:
            if urllib.parse.urlsplit(address).scheme not in schemes:
                raise ValueError("the scheme is not allowed")
            with opener(
                urllib.parse.quote(address, safe="%/:?=&,*+@;"), timeout=timeout
            ) as response:
                return {"address": address, "content": response.read()}
        except urllib.error.HTTPError as exc:
            error = f"HTTP {exc.code}"
            if exc.code not in TRANSIENT_STATUSES:
                break
        except (ValueError, http.client.InvalidURL) as exc:
            return {"error": f"bad address: {exc}"}
        except (OSError, http.client.HTTPException) as exc:
            error = f"no connection: {exc}"
    return {"error": error}
