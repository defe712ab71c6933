"""Test the value parsers on fixed examples and fuzz them against pure Python. Malformed values are synthetic."""

from __future__ import annotations

import math
import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starloom.functions import readings
from starloom.operators.frames import create_literal_df
from tests.support import settings

EXAMPLES = {
    readings.text: {
        "  x ": "x",
        "": None,
        " NULL ": None,
        "null": "null",
        "\tx": "\tx",
        None: None,
    },
    readings.integer: {
        "5": 5,
        " 5.000 ": 5,
        "2.5": 3,
        "-2.5": -3,
        "2.4996": 3,
        "1e3": 1000,
        "1,5": None,
        "abc": None,
        "99999999999": None,
        "\t5": None,
        "５": None,
    },
    readings.identifier: {
        "7.000": 7,
        "99999999999": 99999999999,
        "1000000000000000": None,
    },
    readings.key: {
        "9223372036854775807": 2**63 - 1,
        "-5": -5,
        " 7.0": 7,
        "x": None,
        "9" * 20: None,
    },
    readings.money: {
        "1.005": Decimal("1.01"),
        "-.5": Decimal("-0.50"),
        "1e3": Decimal(1000),
        "1,5": None,
        "1e16": None,
        "0e99": Decimal(0),
        "1e-999999999": Decimal(0),
        "1e999999999": None,
    },
    readings.rate: {"12.3455": Decimal("12.346"), "+1.": Decimal(1)},
    readings.measurement: {
        "1,5": 1.5,
        " 1.5": 1.5,
        "x": None,
        "NaN": None,
        "1e400": None,
        "1d": None,
    },
    readings.day: {
        "31/12/2013": date(2013, 12, 31),
        " 1/2/2013 ": date(2013, 2, 1),
        "2013-1-5T99": date(2013, 1, 5),
        "31/02/2013": None,
        "2013": None,
        "2013-01": None,
        "1/2/13": None,
        "1/2/2013 10:00": None,
    },
    readings.moment: {
        "2013-01-02 11:32:00.1234567": datetime(2013, 1, 2, 11, 32, 0, 123456),
        "2013-01-02": datetime(2013, 1, 2),
        "2013-01-02 24:00:00": None,
        "2013-01-02 11:32": None,
        "2013-01-02 11:32:00Z": None,
    },
    readings.flag: {
        "1": True,
        " TRUE": True,
        "t": True,
        "0": False,
        "F": False,
        "yes": None,
        "t\n": None,
    },
}


def parse_values(spark, parser, values) -> dict:
    raw_df = create_literal_df(
        spark, [(value,) for value in values], "value string"
    ).repartition(2)
    return dict(raw_df.selectExpr("value", parser("value")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reading", EXAMPLES, ids=lambda parser: parser.__name__)
def test_parses_example_values(spark, reading, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_values(spark, reading, EXAMPLES[reading]) == EXAMPLES[reading]


def generate_fuzzed_variants(*originals: str) -> set[str]:
    """Generate thousands of variants of the inputs, with up to three characters inserted, replaced or deleted."""
    rng, variants = random.Random(7), set()
    for _ in range(6000):
        text = rng.choice(originals)
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            noise = rng.choice(["", *"0123456789", *"+-.,eE /T\t\ndf٣"])
            text = text[:position] + noise + text[position + rng.randint(0, 1) :]
        variants.add(text)
    return variants


def match_numeric_literal(text: str) -> str | None:
    return (
        text
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII)
        else None
    )


def plain_money(text: str) -> Decimal | None:
    if match_numeric_literal(text) is None or Decimal(text).copy_abs() >= Decimal(
        "9999999999999999.995"
    ):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def plain_measurement(text: str) -> float | None:
    number = match_numeric_literal(text.replace(",", "."))
    return float(number) if number and math.isfinite(float(number)) else None


def plain_day(text: str) -> date | None:
    day_first = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", text.strip(" "), re.ASCII)
    year_first = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?)(?:[ T].*)?", text.strip(" "), re.ASCII | re.DOTALL
    )
    if not day_first and not year_first:
        return None
    try:
        return date(
            *map(int, day_first.groups()[::-1] if day_first else year_first.groups())
        )
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("reading", "plain", "originals"),
    [
        (readings.money, plain_money, ["1.005", "-12", "1e3", "9999999999999999.99"]),
        (readings.measurement, plain_measurement, ["4,32", "-1.5e3"]),
        (readings.day, plain_day, ["29/2/2016", "2016-02-29", "2013-1-5 10:00"]),
    ],
    ids=["money", "measurement", "day"],
)
def test_parser_matches_python_reference_on_fuzzed_input(
    spark, reading, plain, originals
):
    values = generate_fuzzed_variants(*originals)
    assert parse_values(spark, reading, values) == {
        value: plain(value) for value in values
    }
