"""Web service lookups that send one request per key, distributed over a fixed number of tasks."""

import time
from collections.abc import Callable, Iterator, Mapping
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame

# Requests one key and returns the response body, or raises. Tasks may be retried, so it must be idempotent.
Fetcher = Callable[[str], str]

# Maps rows with a ``key`` to rows with ``key``, ``body`` and ``error``, which is set only when there is no body.
Lookup = Callable[[DataFrame], DataFrame]


def http_fetcher(
    url: str,
    query_param: str = "q",
    headers: Mapping[str, str] | None = None,
    timeout_seconds: float = 30,
) -> Fetcher:
    """Build a fetcher that sends ``GET url?query_param=key``."""
    separator = "&" if "?" in url else "?"

    def fetch(key: str) -> str:
        request = Request(
            f"{url}{separator}{urlencode({query_param: key})}",
            headers=dict(headers or {}),
        )
        with urlopen(request, timeout=timeout_seconds) as response:
            return response.read().decode(
                response.headers.get_content_charset("utf-8"), errors="replace"
            )

    return fetch


def service_lookup(
    fetch: Fetcher,
    connections: int = 8,
    max_attempts: int = 3,
    pause_seconds: float = 1.0,
) -> Lookup:
    """Build a lookup with at most ``connections`` concurrent requests, retrying failures with exponential backoff."""

    def fetch_with_retry(key: str) -> tuple[str, str | None, str | None]:
        error = None
        for attempt in range(max_attempts):
            if attempt:
                time.sleep(pause_seconds * 2 ** (attempt - 1))
            try:
                return key, fetch(key), None
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
        return key, None, error

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                map(fetch_with_retry, batch["key"]), columns=["key", "body", "error"]
            )

    def lookup(keys_df: DataFrame) -> DataFrame:
        partitioned_df = keys_df.select("key").repartition(connections, "key")
        return partitioned_df.mapInPandas(
            fetch_partition, "key string, body string, error string"
        )

    return lookup
