"""Parse the service's JSON bodies: the first day of a response, or all days of an archive response.

A body holds five parallel arrays under ``daily``. A missing or empty array is an error, whereas a
null element counts as a value, so the two cases are handled differently.

The column expressions are large and independent of the data, so they are cached per process.
"""

from functools import cache, reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions import (
    ColumnOrName,
    all_of,
    any_of,
    evaluate_once,
    first_match,
    is_true,
)
from obsflow.functions.json_documents import MAX_DEPTH
from obsflow.functions.json_text import (
    parse_double,
    variant_as_string,
    parse_bigint,
    with_parsed_json,
)
from obsflow.operators.partitioning import repartition_if_small
from obsflow.schemas import HIGH, LOW, PRECIPITATION

# The service's field names for the arrays: date, high, low, precipitation and weather code.
TIME_FIELD = "time"
MAX_TEMPERATURE_FIELD = "temperature_2m_max"
MIN_TEMPERATURE_FIELD = "temperature_2m_min"
PRECIPITATION_FIELD = "precipitation_sum"
WEATHER_CODE_FIELD = "weather_code"
TEMPERATURE_ARRAYS = [MAX_TEMPERATURE_FIELD, MIN_TEMPERATURE_FIELD]
MEASURE_ARRAYS = [
    MAX_TEMPERATURE_FIELD,
    MIN_TEMPERATURE_FIELD,
    PRECIPITATION_FIELD,
    WEATHER_CODE_FIELD,
]
ARRAYS = [TIME_FIELD, *MEASURE_ARRAYS]

# Parse measures as strings to accept quoted numbers and distinguish 61.0 from 61. Only the variant
# type shows whether an element was a JSON string, but it is slower to parse.
_MEASURES_STRING_SCHEMA = ", ".join(f"{name} array<string>" for name in MEASURE_ARRAYS)
_TIME_STRING_SCHEMA = f"{TIME_FIELD} array<string>"
_TIME_VARIANT_SCHEMA = f"{TIME_FIELD} array<variant>"

_UNQUOTED_FIRST_CODE_PATTERN = (
    rf'("{WEATHER_CODE_FIELD}"\s*:\s*\[\s*)(-?[0-9][0-9.eE+-]*)'
)


def _build_nested_schema(path: str, *fields: str) -> str:
    """Build a DDL schema with ``fields`` nested under a dot-separated path."""
    schema = ", ".join(fields)
    for segment in reversed(path.split(".")):
        schema = f"{segment} struct<{schema}>"
    return schema


def _reparse_first_element(
    text: ColumnOrName, path: str, field: str, element_type: str
) -> Column:
    """Reparse a valid JSON string and return the first element of the given array field."""
    parsed = F.from_json(
        text, _build_nested_schema(path, f"{field} array<{element_type}>")
    )
    return F.get(reduce(getitem, [*path.split("."), field], parsed), 0)


def _with_arrays(df: DataFrame, column: str, path: str, time_schema: str) -> DataFrame:
    """Parse the daily arrays. An envelope around the body doesn't count toward the depth limit."""
    schema = _build_nested_schema(path, time_schema, _MEASURES_STRING_SCHEMA)
    return with_parsed_json(
        repartition_if_small(df), column, schema, MAX_DEPTH + path.count(".")
    )


def with_dates(
    df: DataFrame, column: str, path: str = "daily", *fields: str
) -> DataFrame:
    """Apply ``with_parsed_json`` with only the top-level ``fields`` and what ``first_date`` needs."""
    return with_parsed_json(
        df,
        column,
        ", ".join([_build_nested_schema(path, _TIME_STRING_SCHEMA), *fields]),
    )


def first_date(path: str = "daily") -> Column:
    """Return the first date parsed by ``with_parsed_json``, or null if it isn't a JSON string."""
    date_str = F.get(f"json.{path}.{TIME_FIELD}", 0)
    # Only a JSON string can start with a date prefix.
    is_unambiguous = date_str.isNull() | date_str.rlike("^[0-9]{4}-")
    reparsed = variant_as_string(
        _reparse_first_element("json_text", path, TIME_FIELD, "variant")
    )
    return F.when(is_unambiguous, date_str).otherwise(reparsed)


def may_differ_from_raw(code: Column) -> Column:
    """Check whether a parsed code may differ from its raw JSON literal, as with 7.50 and -0."""
    may_be_negative_zero = (code == "0") & F.col("json_text").rlike(r"\[\s*-0")
    return code.contains(".") | code.contains("E") | may_be_negative_zero


def raw_first_code(path: str = "daily") -> Column:
    """Return the first weather code, quoting and reparsing it to preserve the raw literal."""
    quoted_json = F.regexp_replace("json_text", _UNQUOTED_FIRST_CODE_PATTERN, '$1"$2"')
    return _reparse_first_element(quoted_json, path, WEATHER_CODE_FIELD, "string")


@cache
def _first_elements(column: str, path: str) -> dict[str, Column]:
    """Build ``has_*`` presence flags and ``element_*`` strings for each array's first element."""
    arrays = {name: f"json.{path}.{name}" for name in ARRAYS}
    elements = {name: F.get(arrays[name], 0) for name in MEASURE_ARRAYS}
    elements[TIME_FIELD] = first_date(path)
    code = elements[WEATHER_CODE_FIELD]
    elements[WEATHER_CODE_FIELD] = F.when(
        may_differ_from_raw(code), raw_first_code(path)
    ).otherwise(code)
    return {
        "has_body": F.isnotnull(column),
        "has_daily": F.isnotnull(f"json.{path}"),
        **{f"has_{name}": is_true(F.size(array) > 0) for name, array in arrays.items()},
        **{f"element_{name}": element for name, element in elements.items()},
    }


@cache
def _numeric_columns() -> dict[str, Column]:
    return {
        f"number_{name}": parse_double(F.col(f"element_{name}"))
        for name in MEASURE_ARRAYS
    }


@cache
def _observation_columns() -> list[Column]:
    """Map a day's parsed values to the curated table's column names."""
    code_text = F.col(f"element_{WEATHER_CODE_FIELD}")
    return [
        F.col(f"element_{TIME_FIELD}").alias("observation_date"),
        F.col(f"number_{MAX_TEMPERATURE_FIELD}").alias(HIGH),
        F.col(f"number_{MIN_TEMPERATURE_FIELD}").alias(LOW),
        F.col(f"number_{PRECIPITATION_FIELD}").alias(PRECIPITATION),
        parse_bigint(code_text, F.col(f"number_{WEATHER_CODE_FIELD}")).alias(
            "weather_code"
        ),
        code_text.alias("code_text"),
    ]


@cache
def _validation_columns() -> list[Column]:
    present = {name: F.col(f"has_{name}") for name in ARRAYS}
    is_null = {name: F.isnull(f"element_{name}") for name in ARRAYS}
    is_non_numeric = {
        name: ~is_null[name] & F.isnull(f"number_{name}") for name in MEASURE_ARRAYS
    }
    # (failure condition, error code, field), in the order a load encounters them.
    rules = [
        (~F.col("has_body"), "fetch_failed", None),
        (~F.col("is_json"), "invalid_json", None),
        (~F.col("has_daily"), "no_daily", None),
        *[
            (~present[name], "missing_array", name)
            for name in (TIME_FIELD, MAX_TEMPERATURE_FIELD, MIN_TEMPERATURE_FIELD)
        ],
        *[(is_null[name], "null_temperature", name) for name in TEMPERATURE_ARRAYS],
        *[
            (~present[name], "missing_array", name)
            for name in (PRECIPITATION_FIELD, WEATHER_CODE_FIELD)
        ],
        (is_null[TIME_FIELD], "null_time", TIME_FIELD),
        *[(is_non_numeric[name], "not_numeric", name) for name in MEASURE_ARRAYS],
    ]
    starts_with_null = [present[name] & is_null[name] for name in TEMPERATURE_ARRAYS]
    return [
        first_match(
            (condition, error_code) for condition, error_code, _ in rules
        ).alias("problem"),
        first_match((condition, field) for condition, _, field in rules).alias("field"),
        F.col("is_json"),
        (
            present[TIME_FIELD]
            & present[MAX_TEMPERATURE_FIELD]
            & present[MIN_TEMPERATURE_FIELD]
        ).alias("has_temperature_arrays"),
        all_of(present.values()).alias("has_all_arrays"),
        any_of(starts_with_null).alias("has_null_temperature"),
    ]


def with_first_day(df: DataFrame, column: str, wrapped: bool = False) -> DataFrame:
    """Replace a response body column with the date and measures of its first day.

    If ``wrapped`` is true, the body is nested under ``payload``, as in the raw layer.
    In addition to the values and ``code_text`` (the raw weather code), the result includes:

    - ``problem`` and ``field``: the first validation error that prevents loading the day, and the
      affected array. Both are null for a loadable day.
    - ``is_json``: the input is valid JSON of any type.
    - ``has_temperature_arrays``: the date array and both temperature arrays are non-empty.
    - ``has_all_arrays``: all five arrays are non-empty.
    - ``has_null_temperature``: at least one temperature array starts with null.
    """
    passthrough_cols = [name for name in df.columns if name != column]
    path = "payload.daily" if wrapped else "daily"
    return (
        _with_arrays(df, column, path, _TIME_STRING_SCHEMA)
        .withColumns(_first_elements(column, path))
        .withColumns(_numeric_columns())
        .select(
            *passthrough_cols,
            evaluate_once(*_observation_columns(), *_validation_columns()),
        )
    )


def with_archive_validation(
    df: DataFrame, column: str, wrapped: bool = False
) -> DataFrame:
    """Replace an archive body column with ``daily``, ``is_json``, ``problem`` and ``field``.

    A body is valid if all five arrays are present and have the same length.
    """
    path = "payload.daily" if wrapped else "daily"
    arrays = {name: F.col(f"json.{path}.{name}") for name in ARRAYS}
    num_days = F.size(arrays[TIME_FIELD])
    rules = [
        (F.isnull(column), "fetch_failed", None),
        (~F.col("is_json"), "invalid_json", None),
        (F.isnull(f"json.{path}"), "no_daily", None),
        *[(arrays[name].isNull(), "missing_array", name) for name in ARRAYS],
        *[
            (F.size(arrays[name]) != num_days, "uneven_arrays", name)
            for name in MEASURE_ARRAYS
        ],
    ]
    validation = evaluate_once(
        f"json.{path}",
        "is_json",
        first_match(
            (condition, error_code) for condition, error_code, _ in rules
        ).alias("problem"),
        first_match((condition, field) for condition, _, field in rules).alias("field"),
    )
    passthrough_cols = [name for name in df.columns if name != column]
    return _with_arrays(df, column, path, _TIME_VARIANT_SCHEMA).select(
        *passthrough_cols, validation
    )


def explode_daily_arrays(
    df: DataFrame, column: str, wrapped: bool = False
) -> DataFrame:
    """Explode bodies that pass ``with_archive_validation`` into one row per array ``position``.

    ``is_loadable`` follows the same rules as for the first day of a response.
    """
    passthrough_cols = [name for name in df.columns if name != column]
    daily_values = F.arrays_zip(
        *[F.col(f"daily.{name}").alias(f"element_{name}") for name in ARRAYS]
    )
    is_loadable = all_of(
        [
            F.isnotnull(f"element_{TIME_FIELD}"),
            *[F.isnotnull(f"number_{name}") for name in TEMPERATURE_ARRAYS],
            *[
                F.isnotnull(f"number_{name}") | F.isnull(f"element_{name}")
                for name in (PRECIPITATION_FIELD, WEATHER_CODE_FIELD)
            ],
        ]
    )
    return (
        with_archive_validation(df, column, wrapped)
        .filter(F.isnull("problem"))
        .select(*passthrough_cols, F.posexplode(daily_values).alias("position", "day"))
        .select(*passthrough_cols, "position", "day.*")
        .withColumns(
            {
                f"element_{TIME_FIELD}": variant_as_string(
                    F.col(f"element_{TIME_FIELD}")
                ),
                **_numeric_columns(),
            }
        )
        .select(
            *passthrough_cols,
            "position",
            *_observation_columns(),
            is_loadable.alias("is_loadable"),
        )
    )


def _select_archive_bodies(archive: DataFrame) -> DataFrame:
    return archive.select("response_id", "city", "source", "response_text")


def parse_archive_days(archive: DataFrame) -> DataFrame:
    """Parse archive responses into one row per day using ``explode_daily_arrays``."""
    return explode_daily_arrays(_select_archive_bodies(archive), "response_text")


def get_rejected_archive_responses(archive: DataFrame) -> DataFrame:
    """Return the responses that ``parse_archive_days`` rejects, with the reason for each."""
    validated = with_archive_validation(
        _select_archive_bodies(archive), "response_text"
    )
    return validated.filter(F.isnotnull("problem")).drop("daily", "is_json")
