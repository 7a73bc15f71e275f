"""Strict JSON parsing with Spark's built-in parser.

``from_json`` ignores trailing content after the first value and can't distinguish malformed JSON
from a type mismatch. To work around this, the input is parsed as the middle element of an array,
between two sentinels that hold its checksum. Both sentinels end up in their expected positions
only if the input was exactly one JSON value.

This handles all typical input within the JVM. Spark's parser also rejects valid JSON that is
deeply nested or has very long numbers, so the few records it flags as corrupt fall back to the
Python parser in ``json_documents``, whose result is authoritative.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions import all_of, is_true
from obsflow.functions.json_documents import MAX_DEPTH, simplified_json

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_NUMBER_PATTERN = r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
# Every integer below this limit is exactly representable as a double.
_EXACT_DOUBLE_LIMIT = 1e15


@cache
def _parsing_steps(
    column: str, members: str, max_depth: int
) -> list[dict[str, Column]]:
    text, checksum = F.col(column), F.xxhash64(column)
    sentinel = F.concat(F.lit('{"_checksum":'), checksum.cast("string"), F.lit("}"))
    items = F.concat(sentinel, F.lit(","), text, F.lit(","), sentinel)
    wrapped_json = F.concat(F.lit('{"items":['), items, F.lit("]}"))
    schema = f"items array<struct<{members}, _checksum bigint>>, flawed string"
    parsed_checksums = F.col("_typed.items._checksum")
    simplified = F.col("_simplified")
    sentinels_match = all_of(
        [
            F.size(parsed_checksums) == 3,
            *[F.get(parsed_checksums, i) == checksum for i in (0, 2)],
        ]
    )
    has_escaped_letter = text.contains(r"\u00") & text.rlike(r"\\u00[5-7]")
    needs_fallback = F.col("_is_doubtful")
    parsed = F.get("_typed.items", 1).dropFields("_checksum")
    reparsed = F.when(simplified.startswith("{"), F.from_json(simplified, members))
    return [
        {"_typed": F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)},
        {"_is_doubtful": F.isnotnull("_typed.flawed") | has_escaped_letter},
        {"_simplified": simplified_json(F.when(needs_fallback, text), max_depth)},
        {
            "is_json": F.when(needs_fallback, simplified.isNotNull()).otherwise(
                is_true(sentinels_match)
            ),
            "json": F.when(needs_fallback, reparsed).when(sentinels_match, parsed),
            "json_text": F.coalesce(simplified, text),
        },
    ]


def with_parsed_json(
    df: DataFrame, column: str, members: str, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Parse ``column``, adding ``is_json`` and a ``json`` struct with the fields in ``members``.

    ``json`` is null unless the input is a valid JSON object. A field with a type mismatch is null
    and doesn't affect the other fields. Use the added ``json_text`` column for any further
    parsing. Select the required columns with ``evaluate_once`` before filtering on them.
    """
    for step in _parsing_steps(column, members, max_depth):
        df = df.withColumns(step)
    return df.drop("_typed", "_is_doubtful", "_simplified")


def parse_double(element: Column) -> Column:
    """Cast a string element to double if it is a JSON number, quoted or not; otherwise null."""
    return F.when(element.rlike(_NUMBER_PATTERN), element.try_cast("double"))


def parse_bigint(element: Column, double_value: Column) -> Column:
    """Cast an element to bigint given its ``parse_double`` result: 61.0 gives 61, 7.5 null."""
    exact_bigint = F.when(
        F.abs(double_value) < _EXACT_DOUBLE_LIMIT, double_value.try_cast("bigint")
    )
    return F.when(
        double_value == F.rint(double_value),
        exact_bigint.otherwise(element.try_cast("bigint")),
    )


def variant_as_string(element: Column) -> Column:
    """Cast a variant element to string if it is a JSON string; otherwise null."""
    return F.when(F.schema_of_variant(element) == "STRING", element.cast("string"))
