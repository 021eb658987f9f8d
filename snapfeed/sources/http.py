"""Fetching feed URLs in parallel, landing one row per attempt.

Requests are spread over Spark tasks. Each task keeps several requests under
way at once, with a limit per host, and retries a failed attempt (non-2xx
status, timeout, broken connection) up to ``max_attempts`` in all, waiting
twice as long before each retry.  An API key is added to the URL
only at call time and never appears in a column, log line or error text.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from threading import BoundedSemaphore

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Attempts held before they are handed to Spark, in characters of their bodies and in number.
GROUP_CHARS, GROUP_ROWS = 1_000_000, 5_000

ATTEMPT_SCHEMA = "request_id long, attempt int, status int, body string, error string, received_at timestamp"

# transport(url, timeout_seconds) -> (status, body); raises on timeout or connection errors.
Transport = Callable[[str, float | None], tuple[int, str]]


def urllib_transport(allow_file: bool = False) -> Transport:
    """A transport over urllib; ``file://`` URLs only when allowed."""
    def call(url: str, timeout: float | None) -> tuple[int, str]:
        scheme = urllib.parse.urlsplit(url).scheme
        if scheme not in ("http", "https") and not (allow_file and scheme == "file"):
            raise ValueError(f"scheme {scheme!r} is not allowed")
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return getattr(resp, "status", 200) or 200, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace")

    return call


def _with_key(url: str, key: str | None, key_param: str) -> str:
    if not key:
        return url
    sep = "&" if urllib.parse.urlsplit(url).query else "?"
    return f"{url}{sep}{urllib.parse.urlencode({key_param: key})}"


def _scrub(text: str, key: str | None) -> str:
    """``text`` without the key, as it is and as a URL writes it."""
    for form in (key, urllib.parse.quote_plus(key), urllib.parse.quote(key), urllib.parse.quote(key, safe="")) if key else ():
        text = text.replace(form, "***")
    return text


def _at_once(work: Callable[[tuple], list], items: Iterable[tuple], limit: int) -> Iterator[list]:
    """The results of ``work`` in order, with up to ``limit`` items under way and few results waiting."""
    with ThreadPoolExecutor(limit) as pool:
        waiting: deque = deque()
        for item in items:
            waiting.append(pool.submit(work, item))
            if len(waiting) > 2 * limit:
                yield waiting.popleft().result()
        while waiting:
            yield waiting.popleft().result()


def _in_groups(results: Iterable[list[tuple]], columns: list[str]) -> Iterator[pd.DataFrame]:
    """The attempts of all requests as tables of bounded size, also where they have no bodies."""
    rows, held = [], 0
    for made in results:
        rows += made
        held += sum(len(r[3] or "") for r in made)
        if held > GROUP_CHARS or len(rows) >= GROUP_ROWS:
            yield pd.DataFrame(rows, columns=columns)
            rows, held = [], 0
    yield pd.DataFrame(rows, columns=columns)


def fetch(
    requests: DataFrame,
    transport: Transport | None = None,
    max_attempts: int = 3,
    api_key: str | None = None,
    key_param: str = "api_key",
    allow_file: bool = False,
    tasks: int | None = None,
    tries: int | None = None,
    keep: tuple[str, ...] = (),
    at_once: int = 32,
    per_host: int = 32,
    pause: float = 0.5,
) -> DataFrame:
    """Fetch ``requests`` (request_id, url, timeout_s) and return one row per attempt.

    A column ``attempt`` gives the number of a request's next attempt (else 1);
    none is made beyond ``max_attempts``, nor more than ``tries`` in this call.
    Columns named in ``keep`` are carried over. Each task has up to ``at_once``
    requests under way, ``per_host`` of them to one host. The second attempt
    waits ``pause`` seconds, each later one twice as long as the one before.
    """
    columns = ["request_id", "attempt", "status", "body", "error", "received_at", *keep]
    call = transport or urllib_transport(allow_file)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free: dict[str, BoundedSemaphore] = {}

        def attempts(request: tuple) -> list[tuple]:
            request_id, url, timeout, first, *kept = request
            timeout = None if pd.isna(timeout) else float(timeout)
            last = max_attempts if tries is None else min(max_attempts, first + tries - 1)
            rows = []
            for attempt in range(first, last + 1):
                if attempt > 1 and pause:
                    time.sleep(pause * 2 ** (attempt - 2))
                status, body, error = None, None, None
                try:
                    with free.setdefault(urllib.parse.urlsplit(url).netloc, BoundedSemaphore(per_host)):
                        status, body = call(_with_key(url, api_key, key_param), timeout)
                    if not 200 <= status <= 299:
                        error = f"HTTP {status}"
                except Exception as exc:
                    error = _scrub(f"{type(exc).__name__}: {exc}", api_key)
                received = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                rows.append((int(request_id), attempt, status, body, error, received, *kept))
                if error is None:
                    break
            return rows

        requested = (r for pdf in batches for r in pdf.itertuples(index=False, name=None))
        yield from _in_groups(_at_once(attempts, requested, at_once), columns)

    first = F.col("attempt").cast("int") if "attempt" in requests.columns else F.lit(1)
    src = requests.select("request_id", "url", F.col("timeout_s").cast("double").alias("timeout_s"), first.alias("attempt"), *keep)
    if tasks:
        src = src.repartition(tasks, "request_id")
    kept = "".join(f", `{name}` {kind}" for name, kind in src.dtypes if name in keep)
    return src.mapInPandas(run, ATTEMPT_SCHEMA + kept)


def land(attempts: DataFrame, path: str) -> DataFrame:
    """Write fetched attempts once, so parsing never triggers a second fetch."""
    attempts.write.mode("append").parquet(path)
    return attempts.sparkSession.read.parquet(path)
