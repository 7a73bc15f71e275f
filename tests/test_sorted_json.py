"""Tests for the normalized JSON format of response bodies in the raw layer."""

from obsflow.functions import json_documents
from tests.support import column, make_df

# Synthetic test cases, including the malformed JSON at the end.
SORTED_JSON_CASES = {
    '{"b":[7.50,-0,1E5,61.0],"a":"°F"}': r'{"a": "\u00b0F", "b": [7.50, -0, 1E5, 61.0]}',
    ' {"a":1,"a":{"z":"","y":"2"}}\n': '{"a": {"y": "2", "z": ""}}',
    r'["\u00001\u0000",2]': r'["\u00001\u0000", 2]',
    r'["\u005cu0000",2.50]': r'["\\u0000", 2.50]',
    "7" * 5_000: "7" * 5_000,
    "null": "null",
    '["\x001\x00"]': None,
    "[NaN]": None,
    "[1] 2": None,
    "": None,
}


def apply_sorted_json(spark, texts):
    rows = [{"number": i, "text": text} for i, text in enumerate(texts)]
    df = make_df(spark, "number bigint, text string", rows)
    return column(
        df.withColumn("text", json_documents.sorted_json("text")), "text", "number"
    )


def test_sorts_keys_and_preserves_number_formatting(spark):
    assert apply_sorted_json(spark, SORTED_JSON_CASES) == list(
        SORTED_JSON_CASES.values()
    )


def test_json_without_escapes_skips_piecewise_serialization(spark, monkeypatch):
    monkeypatch.setattr(json_documents, "_write_piecewise", None)
    assert apply_sorted_json(spark, ['{"b":7.50,"a":-0}']) == ['{"a": -0, "b": 7.50}']
