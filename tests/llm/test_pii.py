"""Tests for PII detection and redaction, using Python regexes as a reference. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from matinee.llm.pii import BASE_RECOGNIZERS, personal_data_spans, redact
from matinee.llm.queries import personal_data
from tests.llm.support import stored, values
from tests.support import get_physical_plan


def extract_digits(candidate):
    return [int(char) for char in candidate if char.isdigit()]


def is_luhn_valid(candidate):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(candidate)[::-1])
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda candidate: 12 <= len(extract_digits(candidate)) <= 19
        and is_luhn_valid(candidate),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def format_spans(spans):
    return ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )


def collect_pii_spans(spark, texts, *options):
    spans_per_text = values(spark, texts, personal_data_spans("text", *options))
    return [
        [(span.kind, span.start, span.end) for span in spans]
        for spans in spans_per_text
    ]


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        *"@.. -+_(a10🙂é\n",
        "a@b.c",
        "1.2.",
        "255",
        "256",
        "0000000000007",
        "4111 1111 1111 1111",
        "+1 555 0100",
    ]
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)),
    ]
    expected = list(map(plain_spans, texts))
    assert collect_pii_spans(spark, texts, BASE_RECOGNIZERS) == expected
    assert {kind for spans in expected for kind, *_ in spans} == set(PII_RULES)


def test_additional_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": ["iban"],
        "(DE89370400440532013000)": ["iban"],
        "GB83 WEST 1234 5698 7654 32": [],
        "4111 1111 1111 1111 12/29": ["card_amid_digits"],
        "10.0.0.1 4111111111111111": ["ip", "card_amid_digits"],
        "4111 1111 1111 1112 12/29": [],
        "12345678Z": ["dni"],
        "12345678A": [],
        "invoice 12345678Z": [],
        "SSN: 123-45-6789": ["ssn"],
        "SSN: 666-45-6789": [],
        "123-45-6789": [],
        "(212) 555-0100 is my phone": ["local_phone"],
        "(212) 555-0100": [],
        "call +1 (212) 555-0100": ["phone"],
    }
    assert [
        [kind for kind, *_ in spans] for spans in collect_pii_spans(spark, cases)
    ] == list(cases.values())


def test_context_adjusts_score_but_never_removes_base_span(spark):
    texts = [
        "version 10.0.0.1",
        "10.0.0.1",
        "server 10.0.0.1",
        "server" + " " * 60 + "10.0.0.1",
    ]
    assert [
        spans[0].score for spans in values(spark, texts, personal_data_spans("text"))
    ] == [0.55, 0.75, 1.0, 0.75]


def test_redaction_handles_long_and_pii_dense_texts(spark):
    long_non_matches = [
        "7" * 500_000,
        "a" * 500_000 + " @",
        "1 " * 250_000,
        "+1" + "(" * 500_000,
    ]
    cases = {
        "🙂 a@b.co, \ufeff10.0.0.1\ufeff é": "🙂 <EMAIL>, \ufeff<IP>\ufeff é",
        "\ufeffme@10.0.0.1.org!": "\ufeff<EMAIL>!",
        "+1 555 010 0199@x.org.": "<PHONE>.",
        "a@b" + ".c" * 200_000: "<EMAIL>",
        "é a@b.co" * 30_000: "é <EMAIL>" * 30_000,
        **{text: text for text in [None, "", "nothing", *long_non_matches]},
    }
    assert values(
        spark, cases, redact(col("text"), personal_data_spans("text"))
    ) == list(cases.values())


def test_empty_input_returns_no_spans(spark):
    assert collect_pii_spans(spark, []) == []


def test_pii_report_matches_reference_without_python_udfs_or_shuffle(
    spark, sample_folder
):
    report = personal_data(spark, sample_folder)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report))
    expected = []
    for doc in stored(sample_folder, "documents"):
        base_spans = plain_spans(doc["text"])
        card_spans = [
            match.span()
            for match in re.finditer(r"\b[2-6][0-9]{15}\b", doc["text"])
            if is_luhn_valid(match[0])
        ]
        extra_spans = [
            ("card_amid_digits", *span)
            for span in card_spans
            if ("card", *span) not in base_spans
        ]
        kinds = [kind for kind, *_ in base_spans]
        digest = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                *map(kinds.count, PII_RULES),
                digest,
                format_spans(base_spans + extra_spans),
            )
        )
    assert sorted(map(tuple, report.collect())) == sorted(expected)
