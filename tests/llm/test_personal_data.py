"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import random
import re

from dimkit.llm.personal_data import sanitise
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def test_detected_identifiers_match_reference_patterns(spark):
    rng = random.Random(13)
    fragments = [
        *"@. -😀éx0\n",
        "a@b.example",
        "1.2.3.4",
        "256",
        "+1 (555) ",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(500)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS[:-1], (-1, " | ".join(texts) * 5)]
    rows += [(None, "000000000001.2.3.004"), (None, texts[0])]
    result = sanitise(with_conflicting_columns(documents(spark, rows))).collect()
    assert len(result) == len(rows)
    for row in result:
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, row.text or "")
            if is_valid(match[0])
        ]
        assert [span[:3] for span in row.spans if span.kind != "term"] == expected
        assert (
            bool(expected) == (row.sanitised_text != (row.text or ""))
            and row.kind == "mine"
        )


def test_identifying_terms_are_generalised_or_removed(spark):
    rng = random.Random(14)
    rows = [
        (doc_id, f"write to the quiet office {' '.join(generate_words(rng, 5, 10))}")
        for doc_id in range(200)
    ]
    rows += [
        (201, "write to Zorblat Quillon 😀 ana@home.example"),
        (202, "ANA@home.example: the Quillon office, zorblat"),
        (203, "Xanthe met bo@home.example once"),
        (203, "Xanthe met bo@home.example once"),
        (204, "7" * 200_000 + " " + "a" * 200_000 + " 1.2.3.4"),
    ]
    sanitised = dict(
        sanitise(documents(spark, rows)).select("doc_id", "sanitised_text").collect()
    )
    assert sanitised == dict(rows) | {
        201: "write to  qui* 😀 <EMAIL>",
        202: "<EMAIL>: the qui* office, ",
        203: "  <EMAIL> ",
        204: rows[-1][1].replace("1.2.3.4", "<IP>"),
    }


def test_scores_terms_cooccurring_with_identifiers_unique_to_one_text(spark):
    expected = {"write to the office": "write to the office"}
    expected["write to Xanthe bo@home.example"] = "write to  <EMAIL>"
    expected["write to the fluke cy@home.example"] = "write to the fluke <EMAIL>"
    expected |= {f"write to p{i}@home.example": "write to <EMAIL>" for i in range(20)}
    expected |= {
        f"the Quillon office p{i}@firm.example": "the  office <EMAIL>" for i in range(3)
    }
    expected |= {f"the Zorblat office 10.0.0.{i}": "the  office <IP>" for i in range(6)}
    texts = [
        *expected,
        *["write to the office"] * 300,
        *["write to Xanthe bo@home.example"] * 2,
    ]
    result = (
        sanitise(documents(spark, list(enumerate(texts))))
        .select("text", "sanitised_text")
        .collect()
    )
    assert sorted(map(tuple, result)) == sorted(
        (text, expected[text]) for text in texts
    )
