"""Distributed forecast fetching with bounded concurrency.

Requests are spread over ``tasks`` partitions and each task calls the
service from a small thread pool, so at most ``tasks * threads`` calls run
at once. A failed call becomes a row with its error text; the run itself
does not fail. The fetcher is injectable: any callable taking a request
(a dict with at least ``location_id`` and ``url``) and returning
``(http_status, body, error)``. A task holds few answers at a time, however
many requests it has.

:func:`call_service` is for services that limit their callers: it keeps to a
rate and to the waiting times that the service asks for.
"""

from __future__ import annotations

import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, as_completed, wait
from email.utils import parsedate_to_datetime
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Fetcher = Callable[[dict], tuple]
# Takes a request and the number of this call; returns (http_status, body, error, retry_after_s).
Service = Callable[[dict, int], tuple]

# Answers that a task hands on together.
ANSWERS_AT_ONCE = 16

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def http_fetcher(timeout_s: float = 30.0, retries: int = 2, backoff_s: float = 1.0) -> Fetcher:
    """Plain HTTPS GET with a timeout and a few retries on connection errors."""

    def fetch(request: dict) -> tuple:
        last_error = None
        for attempt in range(retries + 1):
            try:
                with urllib.request.urlopen(request["url"], timeout=timeout_s) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace"), None
            except urllib.error.HTTPError as exc:
                body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
                return exc.code, body, str(exc)
            except Exception as exc:
                last_error = f"{type(exc).__name__}: {exc}"
                time.sleep(backoff_s * (attempt + 1))
        return None, None, last_error

    return fetch


def _call_each(batches: Iterable[pd.DataFrame], call: Callable[[dict], tuple], threads: int) -> Iterator[tuple]:
    """The answer to every request as it arrives; two requests per thread are under way or next."""
    under_way = set()
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for batch in batches:
            for request in batch.to_dict("records"):
                if len(under_way) >= 2 * threads:
                    done, under_way = wait(under_way, return_when=FIRST_COMPLETED)
                    yield from (answer.result() for answer in done)
                under_way.add(pool.submit(call, request))
        yield from (answer.result() for answer in as_completed(under_way))


def _answer_frames(
    batches: Iterable[pd.DataFrame], call: Callable[[dict], tuple], threads: int, schema: T.StructType
) -> Iterator[pd.DataFrame]:
    """The answers as frames of ``schema``, each handed on as soon as it is full."""
    for answers in batched(_call_each(batches, call, threads), ANSWERS_AT_ONCE):
        yield pd.DataFrame(list(answers), columns=schema.names)


def _fetch_batches(batches, fetcher: Fetcher, threads: int):
    def call(req: dict) -> tuple:
        started = time.time()
        stamp = pd.Timestamp.now(tz="UTC")
        try:
            status, body, error = fetcher(req)
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        elapsed = int((time.time() - started) * 1000)
        return req["location_id"], req["url"], stamp, status, elapsed, body, error

    for out in _answer_frames(batches, call, threads, FETCH_SCHEMA):
        yield out.astype({"http_status": "Int32", "elapsed_ms": "Int32"})


def fetch_all(requests: DataFrame, fetcher: Fetcher, tasks: int = 8, threads: int = 4) -> DataFrame:
    """Call ``fetcher`` for every request row; one output row per call."""
    spread = requests.select(F.col("location_id").cast("long"), "url").repartition(tasks)
    return spread.mapInPandas(lambda it: _fetch_batches(it, fetcher, threads), FETCH_SCHEMA)


ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("called_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("retry_after_s", T.DoubleType()),
    ]
)


def http_service(timeout_s: float = 30.0) -> Service:
    """One plain HTTPS GET of the request's ``url`` per call, with the seconds that ``Retry-After`` states."""

    def call(request: dict, number: int) -> tuple:
        try:
            with urllib.request.urlopen(request["url"], timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None, None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace"), str(exc), retry_after(exc.headers.get("Retry-After"))

    return call


def retry_after(header: str | None) -> float | None:
    """Seconds to wait by a ``Retry-After`` header, which holds seconds or an HTTP date."""
    if header is None:
        return None
    if header.strip().isdigit():
        return float(header)
    try:
        return max(0.0, parsedate_to_datetime(header).timestamp() - time.time())
    except ValueError:
        return None


class Pace:
    """Lets callers pass one at a time, ``interval`` seconds apart."""

    def __init__(self, interval: float):
        self.interval = interval
        self.free_at = time.monotonic()
        self.lock = threading.Lock()

    def wait(self) -> None:
        """Block until the caller's turn; a pause asked for meanwhile counts too."""
        while True:
            with self.lock:
                now = time.monotonic()
                if now >= self.free_at:
                    self.free_at = now + self.interval
                    return
                left = self.free_at - now
            time.sleep(left)

    def pause(self, seconds: float) -> None:
        with self.lock:
            self.free_at = max(self.free_at, time.monotonic() + seconds)


def call_service(
    requests: DataFrame, service: Service, number: int, calls_per_second: float, tasks: int = 8, threads: int = 4
) -> DataFrame:
    """Call ``service`` once for every request; one row of ANSWER_SCHEMA per call.

    Each of ``tasks`` tasks has an equal share of ``calls_per_second``, so all
    together never exceed it. When the service asks for a wait, the whole task
    waits. An error raised by ``service`` becomes the answer's error text.
    """

    def call_all(batches):
        pace = Pace(tasks / calls_per_second)

        def call(request: dict) -> tuple:
            pace.wait()
            called_at = pd.Timestamp.now(tz="UTC")
            try:
                status, body, error, wait_s = service(request, number)
            except Exception as exc:
                status, body, error, wait_s = None, None, f"{type(exc).__name__}: {exc}", None
            if wait_s:
                pace.pause(wait_s)
            return request["request_id"], called_at, status, body, error, wait_s

        for answers in _answer_frames(batches, call, threads, ANSWER_SCHEMA):
            yield answers.astype({"http_status": "Int32", "retry_after_s": "float64"})

    return requests.repartition(tasks).mapInPandas(call_all, ANSWER_SCHEMA)
