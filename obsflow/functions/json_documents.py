"""Operations on JSON with an unknown schema that Spark's built-ins can't perform losslessly.

The variant type can't distinguish 61.0 from 61 and rejects duplicate keys, so these run as
Arrow UDFs. They share one parser, which defines valid input: exactly one strict JSON value,
nested at most ``MAX_DEPTH`` levels deep. For duplicate keys, the last value is kept.

Some UDFs are marked nondeterministic only to stop the optimizer from evaluating them again for
a filter on their result.
"""

import json
import re
import sys
from collections.abc import Callable
from decimal import MAX_EMAX, MIN_EMIN, Context, Decimal, InvalidOperation
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle these functions by value so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
MAX_DEPTH = 5_000

# Well below Spark's parser limits for numbers and field names, and the ``int`` conversion limit.
_MAX_TOKEN_LENGTH = 500
_NEGATIVE_ZERO = re.compile("-0(?![.eE0-9])")
# No field in a declared schema is nested deeper than this.
_DECLARED_DEPTH = 32


class _RawJson:
    """Text serialised verbatim, such as a number that wouldn't round-trip through float or int."""

    def __init__(self, text: str):
        self.text = text


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _parse_int_lossless(text: str) -> int | _RawJson:
    return (
        _RawJson(text) if text == "-0" or len(text) >= _MAX_TOKEN_LENGTH else int(text)
    )


def _parse_float_lossless(text: str) -> float | _RawJson:
    value = float(text)
    return value if repr(value) == text else _RawJson(text)


def _parse_int_canonical(text: str) -> int | _RawJson:
    return 0 if text == "-0" else _parse_int_lossless(text)


def _parse_float_canonical(text: str) -> float | _RawJson:
    """Return a float if the value round-trips, as it does for up to 15 digits, else raw JSON."""
    value = float(text)
    if len(text) <= 16 and "e" not in text and "E" not in text:
        return value
    try:
        exact = Decimal(text)
    except InvalidOperation:
        return _RawJson(text)
    if Decimal(repr(value)) == exact:
        return value
    return _RawJson(
        f"{exact.normalize(Context(prec=len(text), Emax=MAX_EMAX, Emin=MIN_EMIN)):e}"
    )


def _exceeds_depth(value: Any, depth: int) -> bool:
    level = [value]
    for _ in range(depth + 1):
        containers = [item for item in level if isinstance(item, (dict, list))]
        if not containers:
            return False
        level = [
            x for c in containers for x in (c.values() if isinstance(c, dict) else c)
        ]
    return True


def _write_piecewise(value: Any) -> str:
    """Serialise like ``json.dumps`` with sorted keys, supporting any depth and ``_RawJson``."""
    chunks, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, dict):
            brackets = "{}"
            members = [(f"{json.dumps(key)}: ", item[key]) for key in sorted(item)]
        elif isinstance(item, list):
            brackets = "[]"
            members = [("", member) for member in item]
        else:
            chunks.append(item.text if isinstance(item, _RawJson) else json.dumps(item))
            continue
        chunks.append(brackets[0])
        stack.append(_RawJson(brackets[1]))
        for index, (prefix, member) in reversed(list(enumerate(members))):
            stack += [member, _RawJson(f", {prefix}" if index else prefix)]
    return "".join(chunks)


_encode = json.JSONEncoder(sort_keys=True, check_circular=False).encode


def _write(value: Any) -> str:
    try:
        return _encode(value)
    except (TypeError, RecursionError):
        return _write_piecewise(value)


def _make_fast_key_sorter() -> Callable[[str], str | None]:
    """Build a fast path for sorting keys that avoids a Python call per number.

    The sorter returns None if the input is invalid, too large or contains escapes. Numbers pass
    through as NUL-delimited strings, which is safe because JSON without escapes can't hold NULs.
    """
    mark_number = "\0%s\0".__mod__
    decoder = json.JSONDecoder(
        parse_float=mark_number, parse_int=mark_number, parse_constant=_reject_constant
    )

    def sort_keys(text: str) -> str | None:
        if "\\" in text or len(text) > 2 * MAX_DEPTH:
            return None
        try:
            return (
                _encode(decoder.decode(text))
                .replace(r'"\u0000', "")
                .replace(r'\u0000"', "")
            )
        except (ValueError, RecursionError):
            return None

    return sort_keys


def _make_json_udf(
    convert: Callable[[Any], str | None],
    parse_float: Callable = _parse_float_lossless,
    parse_int: Callable = _parse_int_lossless,
    max_depth: int = MAX_DEPTH,
    make_shortcut: Callable[[], Callable[[str], str | None]] | None = None,
) -> Callable[..., Column]:
    """Build an Arrow UDF that parses JSON and applies ``convert``; invalid input yields null.

    ``make_shortcut`` builds a fast path that returns the same result, or None to fall back.
    """

    def convert_batch(texts: pa.Array) -> pa.Array:
        hooks = {"parse_float": parse_float, "parse_constant": _reject_constant}
        native_int_decoder = json.JSONDecoder(**hooks)
        custom_int_decoder = json.JSONDecoder(**hooks, parse_int=parse_int)
        fast_path = make_shortcut() if make_shortcut else None

        def convert_one(text: str) -> str | None:
            if fast_path and (result := fast_path(text)):
                return result
            use_native_int = len(
                text
            ) < _MAX_TOKEN_LENGTH and not _NEGATIVE_ZERO.search(text)
            try:
                value = (
                    native_int_decoder if use_native_int else custom_int_decoder
                ).decode(text)
            except (ValueError, RecursionError):
                return None
            is_too_deep = len(text) > 2 * max_depth and _exceeds_depth(value, max_depth)
            return None if is_too_deep else convert(value)

        converted = pa.array(
            map(convert_one, texts.drop_null().to_pylist()), pa.string()
        )
        return pc.replace_with_mask(
            pa.nulls(len(texts), pa.string()), texts.is_valid(), converted
        )

    return F.arrow_udf(convert_batch, "string")


def canonical_json(text: Column | str) -> Column:
    """Return canonical JSON with keys sorted at every level, or null for invalid input."""
    return _make_json_udf(
        _write, _parse_float_canonical, _parse_int_canonical
    ).asNondeterministic()(text)


def sorted_json(text: Column | str) -> Column:
    """Sort keys like ``canonical_json``, but preserve the original number formatting."""
    return _make_json_udf(_write, make_shortcut=_make_fast_key_sorter)(text)


def _apply_parser_limits(value: Any, levels: int = _DECLARED_DEPTH) -> Any:
    if isinstance(value, dict):
        keys = [key for key in value if levels and len(key) < _MAX_TOKEN_LENGTH]
        return {key: _apply_parser_limits(value[key], levels - 1) for key in keys}
    if isinstance(value, list):
        return [_apply_parser_limits(item, levels - 1) for item in value if levels]
    is_oversized_number = (
        isinstance(value, _RawJson) and len(value.text) >= _MAX_TOKEN_LENGTH
    )
    return value.text if is_oversized_number else value


def simplified_json(text: Column | str, max_depth: int = MAX_DEPTH) -> Column:
    """Rewrite JSON so Spark parses the same fields as this module; return null if invalid.

    Keys are unescaped and deduplicated, very long numbers are quoted, and values nested deeper
    than any declared field are dropped.
    """

    def simplify(value: Any) -> str:
        return _write(_apply_parser_limits(value))

    return _make_json_udf(simplify, max_depth=max_depth)(text)


def _infer_shape(body: Any) -> str | None:
    if not isinstance(body, dict):
        return None
    path_types = {(name, _JSON_TYPES[type(value)]) for name, value in body.items()}
    daily = body.get("daily")
    for name, value in daily.items() if isinstance(daily, dict) else ():
        path_types.add((f"daily.{name}", _JSON_TYPES[type(value)]))
        if isinstance(value, list) and value:
            path_types.add((f"daily.{name}[0]", _JSON_TYPES[type(value[0])]))
    return json.dumps(sorted(path_types))


def body_shape(text: Column | str) -> Column:
    """Infer a response body's schema as JSON [path, type] pairs; null unless it is an object.

    Paths cover top-level fields, the fields of ``daily`` and the first element of its arrays.
    """
    return _make_json_udf(_infer_shape, float, float).asNondeterministic()(text)
