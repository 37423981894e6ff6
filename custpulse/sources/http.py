"""Fetching documents from URLs inside Spark tasks.

Each task fetches its share of the URLs with a timeout and bounded retries. The
bodies are written once and read back, so later steps parse the same text even if
the remote service changes or is unavailable when a task is retried.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

FETCH_SCHEMA = "url string, status int, body string, error string, fetched_at timestamp"


def url_fetch(urls: DataFrame, url_col: str = "url", timeout: float = 10.0, retries: int = 2,
              backoff: float = 0.5) -> DataFrame:
    """One row per URL: url, status, body, error and fetch time (UTC).

    The helpers are nested so the task code ships with the closure itself.
    """
    def fetch_one(url: str) -> dict:
        import time
        import urllib.error
        import urllib.request

        last_error = None
        for attempt in range(retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    raw = resp.read()
                    status = getattr(resp, "status", None) or 200
                charset = "utf-8"
                return {"status": int(status), "body": raw.decode(charset, errors="replace"), "error": None}
            except urllib.error.HTTPError as err:
                body = err.read().decode("utf-8", errors="replace") if err.fp else None
                if err.code < 500 and err.code != 429:
                    return {"status": err.code, "body": body, "error": str(err)}
                last_error = f"{err.code}: {err.reason}"
            except Exception as err:  # network errors are retried, then reported per URL
                last_error = f"{type(err).__name__}: {err}"
            if attempt < retries:
                time.sleep(backoff * (2 ** attempt))
        return {"status": None, "body": None, "error": last_error}

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for url in pdf[url_col]:
                result = fetch_one(url)
                rows.append({"url": url, **result,
                             "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)})
            yield pd.DataFrame(rows, columns=["url", "status", "body", "error", "fetched_at"])
    return urls.select(url_col).mapInPandas(fetch, FETCH_SCHEMA)


def fetch_once(spark: SparkSession, urls: DataFrame, path: str, url_col: str = "url",
               timeout: float = 10.0, retries: int = 2) -> DataFrame:
    """Fetch every URL once, store the responses at ``path`` and return them."""
    url_fetch(urls, url_col, timeout, retries).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
