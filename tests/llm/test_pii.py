"""Tests for PII redaction. All names, addresses and numbers are synthetic."""

import random
import re

import pytest

from obsflow.llm import pii
from obsflow.llm.pii import SanitisationPolicy, sanitise
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows, get_executed_plan, to_tuples


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_terms = (
        digit << position % 2
        for position, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        12 <= len(extract_digits(match)) <= 19
        and sum(sum(divmod(d, 10)) for d in luhn_terms) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_entities(text):
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span["start"])


def reference_redact(text):
    redacted, last_end = "", 0
    for span in find_entities(text):
        if span["end"] > last_end:
            redacted += f"{text[last_end : span['start']]}[{span['kind'].upper()}]"
            last_end = span["end"]
    return redacted + text[last_end:]


def test_detected_entities_match_reference_patterns(spark, many_partitions):
    rng = random.Random(4)
    fragments = [
        *" .-+@\n(😀\ufeffé01",
        "ab",
        "a@b.cd",
        "10.0.0.255",
        "256",
        "4111 1111 1111 1111",
        "+1 555 010",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 25))) for n in range(1000, 2500)]
    rows += [
        (1, "a@b.c_d@e.f"),
        (1, "a@b.c_d@e.f"),
        (None, "1.2.3.4.5.6.7.8"),
        (2, "0" * 30 + "1.2.3.4"),
    ]
    rows += edge_case_rows()
    result_df = sanitise(
        make_documents_df(spark, rows), SanitisationPolicy(min_texts=10_000)
    )
    assert_same_rows(
        to_tuples(result_df),
        [(n, find_entities(text), reference_redact(text or "")) for n, text in rows],
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_handles_very_long_matches_and_many_entities(spark):
    emails = " ".join(f"user{n}@example.org" for n in range(5000))
    rows = [
        (1, "7" * 300_000 + " a@b.c"),
        (2, "a@b" + ".c" * 100_000),
        (3, emails),
        (4, emails + " "),
    ]
    result = {
        row[0]: row[2] for row in to_tuples(sanitise(make_documents_df(spark, rows)))
    }
    assert result[1].endswith("7 [EMAIL]") and result[2] == "[EMAIL]"
    assert result[3] + " " == result[4] == "[EMAIL] " * 5000


@pytest.mark.parametrize("filter_is_full", [False, True])
def test_quasi_identifiers_are_generalised_or_redacted(
    spark, monkeypatch, filter_is_full
):
    if filter_is_full:
        monkeypatch.setattr(pii, "_FORM_BUCKETS", 1)
    filler = ". " * 200
    rows = [
        (
            1,
            f"Ask Zephyrine of Marlowick at z@example.org{filler}Quillfeather zephyrine",
        ),
        (2, f"z@example.org is Zephyrine of Marlowick{filler}Quillfeather"),
        (3, "Ask Oddbjorn at o@example.org"),
        (4, "Ask Oddbjorn at o@example.org"),
        *(
            (n, f"Ask at the market of {generate_text(n, 5)} what it is")
            for n in range(10, 200)
        ),
    ]
    result = {
        row[0]: row[1:] for row in to_tuples(sanitise(make_documents_df(spark, rows)))
    }
    assert result[1][1] == f"Ask [REDACTED] of mar* at [EMAIL]{filler}qui* [REDACTED]"
    assert [tuple(span.values()) for span in result[2][0]] == [
        ("email", 0, 13),
        ("term", 17, 26),
        ("term", 30, 39),
        ("term", 439, 451),
    ]
    assert result[3][1] == "Ask Oddbjorn at [EMAIL]"
    assert all(result[doc_id] == ([], text) for doc_id, text in rows[4:])


def test_term_entity_cooccurrence_spans_the_whole_document(spark):
    filler = "and so on " * 500
    rows = [
        (1, f"Zephyrine {filler}z@example.org 10.0.0.7"),
        (2, f"Zephyrine Oddbjorn {filler}z@example.org 10.0.0.7 o@example.org"),
        (3, f"Oddbjorn Wendeline {filler}o@example.org"),
        *((n, "and so on") for n in range(10, 200)),
    ]
    result = {
        row[0]: row[2] for row in to_tuples(sanitise(make_documents_df(spark, rows)))
    }
    assert result[1] == f"[REDACTED] {filler}[EMAIL] [IP]"
    assert result[2] == f"[REDACTED] [REDACTED] {filler}[EMAIL] [IP] [EMAIL]"
    assert result[3] == f"[REDACTED] Wendeline {filler}[EMAIL]"


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents_df(spark, [])).isEmpty()
