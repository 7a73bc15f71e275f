"""Tests for response body parsing. All inputs are synthetic; many are deliberately malformed."""

import json
import random
from decimal import Decimal

from obsflow.functions.json_documents import MAX_DEPTH, canonical_json
from obsflow.operators.bodies import with_first_day
from obsflow.operators.payloads import canonicalize_bodies, code_usage
from obsflow.plans.ingestion import raw_event_append
from obsflow.plans.payloads import canonical_payloads
from obsflow.sources.lookups import weather_codes
from obsflow.warehouse import repairs
from obsflow.warehouse.ingest import ingest_responses
from obsflow.warehouse.layout import Warehouse
from obsflow.warehouse.records import append_responses
from tests.one_by_one import INVALID_JSON, parse_json
from tests.support import (
    ABSENT,
    body,
    cities,
    column,
    collect_dicts,
    read_distinct_responses,
    make_df,
    group_by_key,
    response,
    responses,
    read_table_rows,
    to_tuples,
)


def make_texts_df(spark, texts):
    rows = [{"number": index, "text": text} for index, text in enumerate(texts)]
    return make_df(spark, "number bigint, text string", rows)


def parse_bodies(spark, texts, *columns):
    rows = collect_dicts(
        with_first_day(make_texts_df(spark, texts), "text").orderBy("number")
    )
    return [tuple(row[name] for name in columns) for row in rows]


def canonical_json_value(text):
    """Parse JSON into a hashable value for type-strict comparison: 61, 61.0 and true all differ."""

    def to_hashable(value):
        if isinstance(value, dict):
            return frozenset(
                (key, to_hashable(member)) for key, member in value.items()
            )
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, list)
            else (type(value), value)
        )

    value = parse_json(text, parse_float=Decimal)
    return value if value is INVALID_JSON else to_hashable(value)


def assert_keys_are_sorted(text):
    def check_key_order(pairs):
        assert [key for key, _ in pairs] == sorted({key for key, _ in pairs})

    json.loads(text, object_pairs_hook=check_key_order)


def test_json_validation_matches_strict_parser_on_fuzzed_bodies(spark):
    rng = random.Random(5)
    tokens = [*"{}[]\",:\\ \n\t\0-.eE01'/", "null", "NaN", '"a":', "\ufeff", ""]
    seeds = [body(), body(high="x", low=ABSENT), '{"daily":{"time":3}}']
    seeds += ['[1,{"a":"b"}]', "12", '""']
    texts = [
        "",
        " ",
        "1,2",
        "1],[2",
        '{}],"x":[{}',
        '{},{"_checksum":0}]}',
        "Infinity",
        "01",
    ]
    for _ in range(6_000):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset] + rng.choice(tokens) + text[offset + rng.randint(0, 1) :]
            )
        texts.append(text)
    results = zip(texts, parse_bodies(spark, texts, "is_json"))
    assert [
        text
        for text, (valid,) in results
        if valid == (parse_json(text) is INVALID_JSON)
    ] == []


def test_parses_quoted_numbers_and_isolates_malformed_arrays(spark):
    texts = [
        body(high="69.6", low=-3, rain="1e-2", code="61"),
        body(high="n/a", low=True, rain=" 1", code=7.5),
        body().replace("[93.1]", '{"a": [1]}').replace("[0.142]", "0.142"),
        body(high=[1.5, "later"], code=[3, None]),
    ]
    columns = (
        "high_temperature_f",
        "low_temperature_f",
        "precipitation_inches",
        "weather_code",
    )
    assert parse_bodies(spark, texts, *columns) == [
        (69.6, -3.0, 0.01, 61),
        (None, None, None, None),
        (None, 77.0, None, 81),
        (1.5, 77.0, 0.142, 3),
    ]


def test_preserves_weather_code_literal(spark):
    literal_codes = {
        "61.0": 61,
        "7.50": None,
        "6.1e1": 61,
        "-4": -4,
        "9007199254740993": 2**53 + 1,
    }
    literal_codes |= {"-0": 0, "0": 0}
    texts = [body().replace("[81]", f"[ {literal} ]") for literal in literal_codes]
    texts += [text.replace("weather_code", r"weather\u005fcode") for text in texts]
    assert (
        parse_bodies(spark, texts, "code_text", "weather_code")
        == list(literal_codes.items()) * 2
    )
    responses_df = responses(
        spark, *[response(index, text) for index, text in enumerate(texts)]
    )
    usage_df = code_usage(responses_df, weather_codes(spark)).select(
        "code_text", "request_count"
    )
    assert dict(to_tuples(usage_df)) == dict.fromkeys(literal_codes, 2)


def body_with_member(member, day):
    return f'{body(f"2025-11-{day:02d}")[:-1]}, {member}}}'


EDGE_CASE_BODIES = [
    ('{}],"items":[' + body(), "invalid_json"),
    ('{}],"items":[{},' + body(), "invalid_json"),
    (body_with_member('"daily": 5', 1), "no_daily"),
    (body()[:-2] + ', "time": 5}}', "missing_array"),
    (body_with_member('"deep": ' + "[" * 1200 + "0.10" + "]" * 1200, 2), None),
    (body_with_member('"deep": ' + "[" * 1200 + "]" * 1199, 3), "invalid_json"),
    (
        body_with_member('"deep": ' + "[" * (MAX_DEPTH - 1) + "]" * (MAX_DEPTH - 1), 4),
        None,
    ),
    (
        body_with_member('"deep": ' + "[" * MAX_DEPTH + "]" * MAX_DEPTH, 5),
        "invalid_json",
    ),
    (body_with_member('"long": ' + "7" * 1200, 6), None),
    (body_with_member('"long": ' + "7" * 9000, 7), None),
    (body_with_member('"vast": 1e' + "9" * 30, 8), None),
    (body_with_member(f'"{"n" * 60_000}": 1', 9), None),
    (
        body("2025-11-10").replace("[81]", "[7.50]").replace("_code", r"\u005fcode"),
        None,
    ),
    (body("2025-11-11").replace("93.1", "93.1" + "0" * 1200), None),
]


def test_edge_case_bodies_are_consistent_across_parsing_ingest_and_rebuild(
    spark, warehouse
):
    texts, errors = zip(*EDGE_CASE_BODIES)
    assert parse_bodies(spark, texts, "problem") == [(error,) for error in errors]
    valid_ids = [index for index, error in enumerate(errors) if error != "invalid_json"]
    responses_df = responses(
        spark, *[response(index, text) for index, text in enumerate(texts)]
    )
    assert column(canonicalize_bodies(responses_df), "request_id") == valid_ids
    ingest_responses(warehouse, responses_df, cities(spark, "Ash"))
    raw_events = warehouse.raw_events.read()
    curated = warehouse.observations.read()
    assert column(raw_events.dropna(subset="raw_payload"), "request_id") == valid_ids
    assert curated.count() == errors.count(None)
    rebuilt = repairs.rebuild_curated(
        Warehouse.in_scratch(spark), raw_events, weather_codes(spark)
    )
    repairs.require_same_observations(curated, rebuilt)


def test_handles_unicode_escapes_duplicate_keys_and_unrelated_objects(spark):
    texts = [
        body().replace("daily", r"d\u0061ily").replace("2025-11", r"2025\u002d11"),
        body().replace(
            '{"time"', '{"time": ["1999-01-01"], "weather_code": [1.5], "time"'
        ),
        body(code=81.0).replace(
            "{", '{"hourly": {"time": ["x"], "weather_code": [2.0]}, ', 1
        ),
    ]
    rows = parse_bodies(spark, texts, "observation_date", "weather_code", "problem")
    assert rows == [("2025-11-04", 81, None)] * 3


def test_canonical_json_matches_only_for_equal_values(spark):
    groups = [
        ['{"b":1,"a":[0.50,"é"]}', ' { "a" : [5e-1, "\\u00e9"], "b": 0, "b": 1 } '],
        ["61"],
        ["61.0", "6.1E1"],
        ['"61"'],
        ["0.1"],
        ["0.10000000000000000001", "1.00000000000000000010e-1"],
        ["1e400"],
        ['{"\U0001f327":null,"\uffee":1}'],
    ]
    texts = [text for group in groups for text in group]
    df = make_texts_df(spark, texts).withColumn("canonical", canonical_json("text"))
    canonical_texts = column(df, "canonical", "number")
    assert list(group_by_key(zip(canonical_texts, texts)).values()) == groups
    for text, canonical_text in zip(texts, canonical_texts):
        assert canonical_json_value(canonical_text) == canonical_json_value(text)
        assert_keys_are_sorted(canonical_text)


def test_detects_duplicate_payloads(spark, data_dir):
    response_rows = read_distinct_responses(data_dir)
    values = {
        row["request_id"]: canonical_json_value(row["response_text"])
        for row in response_rows
    }
    ids_by_value = group_by_key(
        (value, key) for key, value in values.items() if value is not INVALID_JSON
    )
    rows = collect_dicts(canonical_payloads(spark, data_dir))
    assert sorted(row["request_id"] for row in rows) == sorted(
        sum(ids_by_value.values(), [])
    )
    assert len({row["canonical_json"] for row in rows}) == len(ids_by_value)
    for row in rows:
        value = values[row["request_id"]]
        assert canonical_json_value(row["canonical_json"]) == value
        assert row["first_request_id"] == ids_by_value[value][0]
        assert row["equal_count"] == len(ids_by_value[value])


def test_raw_event_append_preserves_payloads_and_assigns_increasing_ids(
    spark, data_dir
):
    known_cities = {row["city"] for row in read_table_rows(data_dir, "cities")}
    valid_responses = [
        row
        for row in read_distinct_responses(data_dir)
        if row["city"] in known_cities
        and parse_json(row["response_text"]) is not INVALID_JSON
    ]
    events = collect_dicts(raw_event_append(spark, data_dir).orderBy("request_id"))
    existing_events = read_table_rows(data_dir, "raw_weather_events")
    previous_id = max((event["raw_event_id"] for event in existing_events), default=0)
    for row, event in zip(valid_responses, events, strict=True):
        url_json = json.dumps(row["request_url"])
        expected_payload = (
            f'{{"payload": {row["response_text"]}, "request_url": {url_json}}}'
        )
        assert canonical_json_value(event["raw_payload"]) == canonical_json_value(
            expected_payload
        )
        assert_keys_are_sorted(event["raw_payload"])
        assert event["ingestion_timestamp"] == row["requested_at"].isoformat(
            timespec="seconds"
        )
        assert (
            event["request_id"] == row["request_id"]
            and event["raw_event_id"] > previous_id
        )
        previous_id = event["raw_event_id"]


def test_append_is_idempotent_per_load_name(spark, warehouse):
    responses_df = responses(spark, response(4, "null"), response(4, "null"))
    for load_name in ("first", "first", "second"):
        append_responses(warehouse, responses_df, cities(spark, "Ash"), load_name)
    assert column(warehouse.raw_events.read(), "raw_event_id") == [1, 2]
