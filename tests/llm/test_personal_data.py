"""Test PII detection against reference regexes, and PII discovery on injected cases. All identifiers are synthetic."""

from __future__ import annotations

import random
import re

from starloom.llm.personal_data import (
    DISCOVERED,
    BootstrapConfig,
    find_personal_data,
    with_personal_data,
)
from tests.llm.support import (
    documents,
    generate_text,
    create_partitioned_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_digits = (
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_rules_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = "a@b.cd 4111111111111111 4111-1111-1111-1111 10.0.0.255 1.2.3.256 00000000001.2.3.4".split()
    fragments += [*"@.-+_ 0179x\n😀é", " ", " ", "+44 20 7946 0000", "+1(202)555-0100"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    matches_df = find_personal_data(documents(spark, texts)).filter(
        f"kind <> '{DISCOVERED}'"
    )
    expected = sorted(
        (n, *span, text[span[1] : span[2]])
        for n, text in enumerate(texts)
        for span in find_reference_spans(text)
    )
    assert {span[1] for span in expected} == set(RULES)
    assert (
        collect_sorted(matches_df, "doc_id", "kind", "start", "end", "value")
        == expected
    )


def test_bootstrapping_discovers_patterns_and_identifiers(spark):
    handles = ["kim_77", "555 0142", "lee [at] example [dot] org", "AB-99812"]
    sentences = [f"Reach me at user{n}@example.org" for n in range(12)]
    sentences += [f"reach me at {handle}" for handle in handles]
    sentences += [f"My login: {handle}" for handle in [*handles, "sam_1984"]]
    sentences += ["ask kim_77 today"]
    # Seeds also appear in low-precision contexts: after a common word and after a phrase that mostly precedes non-PII numbers.
    sentences += [f"the 10.0.0.{n} and the rest of the day" for n in range(6)] + [
        "the 2024-01-05"
    ]
    sentences += [f"build number 10.1.1.{n}" for n in range(3)] + [
        f"build number 7700{n}" for n in range(30)
    ]
    docs_df = documents(
        spark,
        [
            f"{generate_text(n, 12)} {text} {generate_text(n + 500, 12)}"
            for n, text in enumerate(sentences)
        ],
    )

    def get_discovered_values(config: BootstrapConfig) -> list[str]:
        return [
            row.value
            for row in find_personal_data(docs_df, config).collect()
            if row.kind == DISCOVERED
        ]

    assert sorted(get_discovered_values(BootstrapConfig(iterations=1))) == sorted(
        [*handles * 2, "kim_77"]
    )
    assert sorted(get_discovered_values(BootstrapConfig())) == sorted(
        [*handles * 2, "kim_77", "sam_1984"]
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{'a' * 200_000} {'1' * 200_000} x {'1-' * 100_000} x {'1.' * 3}1"
    rows = [
        (1, None),
        (2, ""),
        (3, "a@b.cd"),
        (3, "a@b.cd"),
        (None, "x a@b.cd"),
        (None, "x"),
        (4, long_text),
    ]
    docs_df = with_conflicting_columns(create_partitioned_df(spark, rows))
    result_df = with_personal_data(docs_df)
    assert result_df.columns == [*docs_df.columns, "spans"]
    expected_starts = [
        (None, []),
        (None, [2]),
        (1, []),
        (2, []),
        (3, [0]),
        (3, [0]),
        (4, [len(long_text) - 7]),
    ]
    assert collect_sorted(result_df, "doc_id", "spans.start") == expected_starts


def test_handles_empty_input(spark):
    assert with_personal_data(documents(spark, [])).isEmpty()
