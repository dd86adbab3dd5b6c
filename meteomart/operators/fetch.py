"""Weather fetching: requests from the store dimension, the fetch itself and its log."""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.functions.parsing import plain_decimal
from meteomart.functions.text import redact_param
from meteomart.session import checkpointed, ensure_on_executors, scratch_path, use_utc
from meteomart.tables import read_table


class InvalidCoordinates(ValueError):
    """Raised in strict mode when any store has an unusable coordinate."""


def _coordinate_reason() -> Column:
    lat_ok = F.coalesce(plain_decimal("latitude"), F.lit(False))
    lon_ok = F.coalesce(plain_decimal("longitude"), F.lit(False))
    return (
        F.when(~lat_ok & ~lon_ok, "invalid_latitude_and_longitude")
        .when(~lat_ok, "invalid_latitude")
        .when(~lon_ok, "invalid_longitude")
    )


def store_requests(stores: DataFrame, process_date=None, strict: bool = False,
                   rejects_path: str | None = None) -> DataFrame:
    """One fetch request per store with numeric coordinates for ``process_date``.

    Strict mode fails the run on any invalid coordinate and produces nothing.
    Lenient mode leaves such stores out and, given ``rejects_path``, writes
    them with their reason.
    """
    day = F.current_date() if process_date is None else F.lit(process_date).cast("date")
    checked = stores.select("store_id", "latitude", "longitude", _coordinate_reason().alias("reason"))
    bad = checked.where(F.col("reason").isNotNull())
    if strict and bad.limit(1).count() > 0:
        raise InvalidCoordinates("stores with invalid coordinates: "
                                 + ", ".join(str(r.store_id) for r in bad.limit(20).collect()))
    if rejects_path is not None:
        bad.withColumn("date_key", day).write.mode("append").parquet(rejects_path)
    return checked.where(F.col("reason").isNull()).select(
        "store_id",
        F.trim("latitude").cast("double").alias("latitude"),
        F.trim("longitude").cast("double").alias("longitude"),
        day.alias("date_key"),
    )


STORE_FETCH_REQUESTS_SQL = r"""
SELECT store_id, CAST(trim(latitude) AS DOUBLE) AS latitude, CAST(trim(longitude) AS DOUBLE) AS longitude,
       current_date AS date_key
FROM store_master
WHERE regexp_full_match(trim(latitude), '[+-]?\d+(\.\d+)?')
  AND regexp_full_match(trim(longitude), '[+-]?\d+(\.\d+)?')
"""


def read_store_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the store dimension as header CSV, all text, by column name.

    Columns may come in any order and beside others; a leading byte-order mark
    is ignored. A missing column fails the read.
    """
    rows = spark.read.option("header", True).option("enforceSchema", False).option("encoding", "UTF-8").csv(path)
    named = rows.toDF(*[name.lstrip("\ufeff").strip() for name in rows.columns])
    return named.select("store_id", "city", "province", "latitude", "longitude", "region")


# ---------------------------------------------------------------- fetching

FETCH_RESULT_SCHEMA = (
    "store_id string, date_key date, status string, attempts int, payload string, message string"
)


class FetchError(Exception):
    """A failed call; ``retryable`` marks throttling, timeouts and server errors."""

    def __init__(self, message: str, retryable: bool = True):
        super().__init__(message)
        self.retryable = retryable


def _fetch_batches(fetch: Callable[[dict], str], max_attempts: int, base_delay: float,
                   secret_param: str):
    import re

    secret = re.compile(rf"({secret_param}=)[^&\s]*")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = random.Random()
        for pdf in batches:
            rows = []
            for request in pdf.to_dict("records"):
                payload, message, attempt = None, None, 0
                while attempt < max_attempts:
                    attempt += 1
                    try:
                        payload = fetch(request)
                        message = None
                        break
                    except FetchError as exc:
                        message = str(exc)
                        if not exc.retryable:
                            break
                    except Exception as exc:  # any transport failure becomes an error row
                        message = f"{type(exc).__name__}: {exc}"
                    if attempt < max_attempts:
                        time.sleep(rng.uniform(0, base_delay * 2 ** (attempt - 1)))
                status = "success" if payload is not None else "error"
                safe = secret.sub(r"\g<1>***", message) if message else None
                rows.append((request["store_id"], request["date_key"], status, attempt, payload, safe))
            yield pd.DataFrame(rows, columns=["store_id", "date_key", "status", "attempts",
                                              "payload", "message"])

    return run


def fetch_weather(requests: DataFrame, fetch: Callable[[dict], str],
                  parallelism: int | None = None, max_attempts: int = 3,
                  base_delay: float = 1.0, secret_param: str = "appid") -> DataFrame:
    """Call ``fetch(request)`` once per request row on executors, with retries.

    ``request`` is the row as a dict (store_id, latitude, longitude, date_key
    and any extra columns). Retries use exponential backoff with full jitter
    and stop early on errors marked not retryable. A store whose calls all
    fail yields an error row whose message has the service key masked; other
    stores continue. ``parallelism`` bounds concurrent calls (one task each).
    The result is checkpointed once, since recomputation would repeat calls.
    """
    ensure_on_executors(requests.sparkSession)
    n = parallelism or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    results = requests.repartition(n, "store_id").mapInPandas(
        _fetch_batches(fetch, max_attempts, base_delay, secret_param), FETCH_RESULT_SCHEMA
    )
    return checkpointed(results)


def https_fetcher(api_key: str, base_url: str, timeout: float = 10.0) -> Callable[[dict], str]:
    """A fetcher for a current-weather HTTP service in metric units, over HTTPS with a timeout."""

    def fetch(request: dict) -> str:
        import urllib.error
        import urllib.parse
        import urllib.request

        query = urllib.parse.urlencode({"lat": request["latitude"], "lon": request["longitude"],
                                        "appid": api_key, "units": "metric"})
        url = f"{base_url}?{query}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.read().decode("utf-8")
        except urllib.error.HTTPError as exc:
            retry = exc.code == 429 or exc.code >= 500
            raise FetchError(f"{exc.code} {exc.reason} for url: {url}", retryable=retry) from None
        except (urllib.error.URLError, TimeoutError) as exc:
            raise FetchError(f"request failed for url: {url}: {exc}") from None

    return fetch


# ---------------------------------------------------------------- fetch log

def _status() -> Column:
    return F.lower(F.trim("status"))


def fetch_outcomes(fetch_log: DataFrame) -> DataFrame:
    """One outcome per (day, store): attempts, errors, final status and retry need."""
    s = _status()
    g = fetch_log.groupBy("date_key", "store_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(s == "error", True)).alias("errors"),
        F.coalesce(F.max(s == "success"), F.lit(False)).alias("succeeded"),
        F.max_by(s, F.struct("requested_at", "request_id")).alias("last_status"),
        F.min(F.when(s == "success", F.col("requested_at"))).alias("first_success_at"),
    )
    return g.withColumn("needs_retry", ~F.col("succeeded"))


FETCH_OUTCOMES_SQL = """
SELECT date_key, store_id, count(*) AS attempts,
       count(*) FILTER (WHERE lower(trim(status)) = 'error') AS errors,
       bool_or(lower(trim(status)) = 'success') AS succeeded,
       arg_max(lower(trim(status)), (requested_at, request_id)) AS last_status,
       min(requested_at) FILTER (WHERE lower(trim(status)) = 'success') AS first_success_at,
       NOT bool_or(lower(trim(status)) = 'success') AS needs_retry
FROM fetch_log GROUP BY date_key, store_id
"""


def error_kind(message: Column) -> Column:
    """http_NNN, timeout, storage or other, from an error message."""
    code = F.regexp_extract(message, r"^(\d{3}) ", 1)
    return (
        F.when(code != "", F.concat(F.lit("http_"), code))
        .when(F.lower(message).contains("timed out"), "timeout")
        .when(message.contains("PutObject"), "storage")
        .otherwise("other")
    )


def fetch_error_kinds(fetch_log: DataFrame) -> DataFrame:
    """Errors per day and kind, with stores affected and stores a retry rescued."""
    errors = fetch_log.where(_status() == "error").select(
        "date_key", "store_id", error_kind(F.col("message")).alias("kind"))
    rescued = fetch_log.where(_status() == "success").select(
        "date_key", "store_id", F.lit(True).alias("_ok")).distinct()
    return errors.join(rescued, ["date_key", "store_id"], "left").groupBy("date_key", "kind").agg(
        F.count(F.lit(1)).alias("errors"),
        F.countDistinct("store_id").alias("stores"),
        F.countDistinct(F.when(F.col("_ok"), F.col("store_id"))).alias("retried_ok"),
    )


FETCH_ERROR_KINDS_SQL = r"""
WITH e AS (SELECT date_key, store_id,
                  CASE WHEN regexp_matches(message, '^\d{3} ') THEN 'http_' || substr(message, 1, 3)
                       WHEN lower(message) LIKE '%timed out%' THEN 'timeout'
                       WHEN message LIKE '%PutObject%' THEN 'storage' ELSE 'other' END AS kind
           FROM fetch_log WHERE lower(trim(status)) = 'error'),
ok AS (SELECT DISTINCT date_key, store_id FROM fetch_log WHERE lower(trim(status)) = 'success')
SELECT e.date_key, e.kind, count(*) AS errors, count(DISTINCT e.store_id) AS stores,
       count(DISTINCT ok.store_id) AS retried_ok
FROM e LEFT JOIN ok ON e.date_key = ok.date_key AND e.store_id = ok.store_id
GROUP BY e.date_key, e.kind
"""


def redact_fetch_errors(fetch_log: DataFrame, secret_param: str = "appid") -> DataFrame:
    """Error rows with every value of the service-key parameter masked."""
    return fetch_log.where(_status() == "error").select(
        "request_id", "store_id", "date_key", "attempt",
        redact_param(F.col("message"), secret_param).alias("message"),
    )


REDACT_FETCH_ERRORS_SQL = r"""
SELECT request_id, store_id, date_key, attempt,
       regexp_replace(message, 'appid=[^&\s]*', 'appid=***', 'g') AS message
FROM fetch_log WHERE lower(trim(status)) = 'error'
"""


# ---------------------------------------------------------------- entry points

def run_store_fetch_requests(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return store_requests(read_table(spark, root, "store_master"),
                          rejects_path=scratch_path(spark, "store_request_rejects"))


def run_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return fetch_outcomes(read_table(spark, root, "fetch_log"))


def run_fetch_error_kinds(spark: SparkSession, root: str) -> DataFrame:
    return fetch_error_kinds(read_table(spark, root, "fetch_log"))


def run_redact_fetch_errors(spark: SparkSession, root: str) -> DataFrame:
    return redact_fetch_errors(read_table(spark, root, "fetch_log"))
