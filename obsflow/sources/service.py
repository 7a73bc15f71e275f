"""Build request URLs and call the weather service, once per city, source and date."""

import sys
import threading
import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from functools import partial
from http.client import HTTPException

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.functions import ColumnOrName
from obsflow.functions.dates import now
from obsflow.functions.text import plain_decimal, url_value
from obsflow.operators.bodies import MEASURE_ARRAYS
from obsflow.operators.loading import REQUESTED_DAY_KEY
from obsflow.operators.ordering import with_position
from obsflow.operators.partitioning import first_per_key, join_lookup, disable_broadcast
from obsflow.scratch import materialize

# Pickle this module by value so the package doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# URL template; {source} is replaced with the source name.
ENDPOINT = "https://{source}.example/v1/forecast"
TIMEOUT_SECONDS = 30

# Takes rows with a city, a source and a requested date, and adds the response columns.
Service = Callable[[DataFrame], DataFrame]

_RESPONSE_COLUMNS = ["requested_at", "request_url", "response_text", "fetch_error"]
_CALL_RESULT_SCHEMA = "started bigint, response_text string, fetch_error string"
_FETCH_BATCH_SIZE = 256


def _build_query_string(**parameters: ColumnOrName) -> Column:
    pairs = [
        F.concat(F.lit(f"{name}="), url_value(value))
        for name, value in parameters.items()
    ]
    return F.concat_ws("&", *pairs)


def with_request_url(
    requests: DataFrame, cities: DataFrame, endpoint: str = ENDPOINT
) -> DataFrame:
    """Add ``known_city`` and ``request_url``. The URL is null if the city isn't in ``cities``."""
    # The service's query parameters, in order. The start and end dates are both the requested date.
    location_query = _build_query_string(
        latitude=plain_decimal("latitude"),
        longitude=plain_decimal("longitude"),
        daily=F.lit(",".join(MEASURE_ARRAYS)),
        temperature_unit=F.lit("fahrenheit"),
        wind_speed_unit=F.lit("mph"),
        precipitation_unit=F.lit("inch"),
        timezone="timezone",
    )
    date_query = _build_query_string(
        start_date="requested_date", end_date="requested_date"
    )
    base_url = F.replace(F.lit(endpoint), F.lit("{source}"), "source")
    url = F.concat(base_url, F.lit("?"), "place_query", F.lit("&"), date_query)
    return (
        join_lookup(
            requests,
            cities.select("city", location_query.alias("place_query")),
            ["city"],
        )
        .withColumns({"known_city": F.isnotnull("place_query"), "request_url": url})
        .drop("place_query")
    )


def http_get(url: str, seconds: float = TIMEOUT_SECONDS) -> str:
    """Return the response body for ``url``, timing out if it is still arriving after ``seconds``."""
    deadline, chunks = time.monotonic() + seconds, []
    with urllib.request.urlopen(url, timeout=seconds) as response:
        while chunk := response.read1():
            if time.monotonic() > deadline:
                raise TimeoutError(f"No complete answer within {seconds} s")
            chunks.append(chunk)
    return b"".join(chunks).decode("utf-8")


def within(seconds: float, download: Callable[[str], str], url: str) -> str:
    """Run ``download`` with an overall timeout covering DNS lookup, connect, redirects and reads.

    A socket timeout resets with every byte received, so the download runs in a daemon thread
    that can be abandoned.
    """
    future = Future()

    def run_download() -> None:
        try:
            future.set_result(download(url))
        except Exception as error:
            future.set_exception(error)

    threading.Thread(target=run_download, daemon=True).start()
    if not wait([future], seconds).done:
        raise TimeoutError(f"No complete answer within {seconds} s")
    return future.result()


def _call_service(
    download: Callable[[str], str], connections: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def fetch_url(url: str | None) -> tuple[int, str | None, str | None]:
        start_time = int(time.time())
        if url is None:
            return start_time, None, "The city is not listed"
        try:
            return start_time, download(url), None
        except (OSError, HTTPException, ValueError) as error:
            return start_time, None, f"{type(error).__name__}: {error}"

    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            for offset in range(0, len(batch), _FETCH_BATCH_SIZE):
                chunk = batch.slice(offset, _FETCH_BATCH_SIZE)
                start_times, bodies, errors = zip(
                    *pool.map(fetch_url, chunk["request_url"].to_pylist())
                )
                yield (
                    chunk.append_column("started", pa.array(start_times, pa.int64()))
                    .append_column("response_text", pa.array(bodies, pa.string()))
                    .append_column("fetch_error", pa.array(errors, pa.string()))
                )


def live_service(
    cities: DataFrame,
    endpoint: str = ENDPOINT,
    *,
    download: Callable[[str], str] = http_get,
    seconds: float = TIMEOUT_SECONDS,
    tasks: int | None = None,
    connections: int = 4,
) -> Service:
    """Return a service that calls ``endpoint`` with a timeout of ``seconds`` per request.

    Requests run in ``tasks`` tasks with ``connections`` connections each, which caps the load on
    the endpoint. They are sent every time the result is evaluated, so write it out before use.
    """
    fetch_batches = partial(
        _call_service, partial(within, seconds, download), connections
    )
    tasks = tasks or cities.sparkSession.sparkContext.defaultParallelism

    def fetch_responses(requests: DataFrame) -> DataFrame:
        requests_with_urls = with_request_url(requests, cities, endpoint).drop(
            "known_city"
        )
        schema = f"{requests_with_urls.schema.toDDL()}, {_CALL_RESULT_SCHEMA}"
        responses = requests_with_urls.repartition(tasks, *requests.columns).mapInArrow(
            fetch_batches, schema
        )
        return responses.withColumn(
            "requested_at", F.timestamp_seconds("started")
        ).drop("started")

    return fetch_responses


def recorded_service(responses: DataFrame) -> Service:
    """Return an offline service that replays the first recorded response for each requested day."""
    recorded = responses.select("request_id", *REQUESTED_DAY_KEY, *_RESPONSE_COLUMNS)
    first_responses = first_per_key(recorded, REQUESTED_DAY_KEY, "request_id").drop(
        "request_id"
    )
    first_responses = materialize(first_responses, "recorded-answers")

    def replay_responses(requests: DataFrame) -> DataFrame:
        no_response_error = F.when(
            F.isnull("requested_at"), "No response is recorded for this day"
        )
        defaults = {
            "fetch_error": F.coalesce("fetch_error", no_response_error),
            "requested_at": F.coalesce("requested_at", now()),
        }
        # Materializing the keys gives them a known size, so Spark can filter responses during the
        # scan instead of shuffling every recorded body for each batch of requests.
        request_keys = materialize(
            requests.select(*REQUESTED_DAY_KEY), "requested-days"
        )
        matched = join_lookup(
            first_responses, request_keys, REQUESTED_DAY_KEY, "left_semi"
        )
        return join_lookup(
            requests, disable_broadcast(matched), REQUESTED_DAY_KEY
        ).withColumns(defaults)

    return replay_responses


def fetch(
    requests: DataFrame,
    service: Service,
    landing_folder: str,
    *,
    run_type: str,
    first_request_id: int = 1,
) -> DataFrame:
    """Send one request per city, source and requested date, and store every body or error.

    Responses are written to ``landing_folder``, which must not exist yet, and then read back, so
    requests are only repeated when a task is retried.
    """
    key_columns = ["requested_date", "city", "source"]
    numbered = with_position(requests.select(*key_columns).distinct(), key_columns)
    request_id = (F.col("position") + (first_request_id - 1)).alias("request_id")
    responses = service(numbered.select(request_id, *key_columns)).withColumn(
        "run_type", F.lit(run_type)
    )
    responses.select(*schemas.column_names(schemas.RESPONSES)).write.parquet(
        landing_folder
    )
    return requests.sparkSession.read.schema(schemas.RESPONSES).parquet(landing_folder)
