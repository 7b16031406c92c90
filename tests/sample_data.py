"""Test data builders. All rows are synthetic, including the deliberately malformed catalog lines."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from perkwise.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
}
OFFER_FIELDS = ("id", "offer_type", "reward", "difficulty", "duration", "channels")


def at(hours: float | None) -> datetime | None:
    """Return the timestamp ``hours`` hours after the start of 2024, or None if ``hours`` is None."""
    return None if hours is None else datetime(2024, 1, 1) + timedelta(hours=hours)


def exposure(exposure_id, user_id, offer_id, hour, channel="web", logged=None) -> tuple:
    return exposure_id, user_id, offer_id, at(hour), channel, at(logged or hour or 0)


def purchase(purchase_id, user_id, hour, amount, logged=None) -> tuple:
    return (
        purchase_id,
        user_id,
        at(hour),
        None if amount is None else Decimal(amount),
        at(logged or hour or 0),
    )


def offer_line(line_id, hour, *fields, file_name="catalog.json") -> tuple:
    return line_id, file_name, at(hour), json.dumps(dict(zip(OFFER_FIELDS, fields)))


def arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a raw table name or a DDL schema string."""
    fields = [column.split(" ") for column in SCHEMAS.get(schema, schema).split(", ")]
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    return pa.table(columns)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), SCHEMAS.get(schema, schema))


def write_tables(output_dir: Path, **tables) -> str:
    """Write all raw tables as Parquet and return the directory. Tables not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(tables.get(name, []), name), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small tables with many ties, refunds, duplicates, nulls and extreme values.

    Keys are skewed: one user and one offer each account for about a third of the events.
    """
    rng = random.Random(seed)

    def maybe_null(value, null_rate=0.04):
        return None if rng.random() < null_rate else value

    def sample_skewed(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def sample_event_hour():
        # Hour 1658.5 is 02:30 on 2024-03-10, which falls in New York's daylight saving time gap.
        return (
            1658.5
            if rng.random() < 0.05
            else 900 + 12 * rng.randrange(110) + rng.choice([0, 0, 0, 0.5, 1])
        )

    def sample_arrival_hour(event_hour):
        return event_hour + rng.choice([0, 0, 0, -0.1, 24, 25, 500])

    def sample_offer_terms():
        return (
            maybe_null(
                rng.choice(
                    [
                        "bogo",
                        "discount",
                        "discount",
                        "informational",
                        "BOGO",
                        "",
                        "réduction",
                    ]
                )
            ),
            maybe_null(rng.choice([0, 2, 2, 5, 10, 10, -1])),
            maybe_null(rng.choice([0, 5, 5, 10, 10, 20, 50, 400])),
            maybe_null(rng.choice([0.5, 1.0, 1.5, 3.0, 7.0, 7.0, 30.0, 1 / 3, 0.0])),
            maybe_null(
                rng.choices(
                    ["web", "email", "mobile", "social"] * 4 + ["fax", None],
                    k=rng.randrange(5),
                )
            ),
        )

    def add_duplicates(rows):
        rows = (
            rows + rng.choices(rows, k=len(rows) // 15) + [rows[0]] * (len(rows) // 10)
        )
        return rng.sample(rows, len(rows))

    offer_ids = [f"{number:032x}" for number in range(50)]
    offers = [(offer_ids[0], "discount", 2, 20, 7.0, ["web", "email", "mobile"])]
    offers += [
        (maybe_null(offer_id), *sample_offer_terms())
        for offer_id in offer_ids[1:] + offer_ids[45:]
    ]
    offers += [
        ("endless", "bogo", 900, 900, 1e300, ["web"]),
        ("instant", "bogo", 1, 1, 1e-14, ["web"]),
        ("unreachable", "discount", 1, 10**17, 7.0, ["email"]),
        ("not a number", "bogo", 1, 1, float("nan"), []),
        ("infinite", "a/b=c", 1, 1, float("inf"), [""]),
        ("f" * 32 + "\n", "bogo", 1, 1, 1.0, ["web"]),
    ]
    exposed_offer_ids = offer_ids + [
        "endless",
        "instant",
        "unreachable",
        "not a number",
        "infinite",
        "unknown",
        "",
    ]
    user_ids = list(range(-3, 57))

    lines = [
        offer_line(
            line_id,
            600 + 96 * rng.randrange(16),
            sample_skewed(offer_ids + ["new", ""]),
            *fields,
        )
        for line_id in rng.sample(range(9000), 900)
        for fields in [
            (
                sample_offer_terms()
                if rng.random() < 0.5
                else ("bogo", 5, 5, rng.choice([2, 7.0]), offers[0][5])
            )
        ]
    ]
    lines = [
        (line_id, f"{ts:%m%d}-{line_id % 2}.json", ts, text)
        for line_id, _, ts, text in lines
    ]
    malformed_lines = [
        "",
        " \t",
        "{",
        "null",
        "[]",
        '{"id": 5}',
        '{"reward": 2.0}',
        '{"id": "a"} x',
        '{"channels": [1]}',
    ]
    lines += [
        (9000 + n, f"broken-{n // 2}.json", at(700), text)
        for n, text in enumerate(malformed_lines)
    ]

    exposures = [
        exposure(
            exposure_id,
            maybe_null(sample_skewed(user_ids)),
            maybe_null(sample_skewed(exposed_offer_ids)),
            maybe_null(exposure_hour := sample_event_hour()),
            maybe_null(rng.choice(["web", "email", "mobile", "social", "Web "])),
            sample_arrival_hour(exposure_hour),
        )
        for exposure_id in rng.sample(range(9000), 900)
    ]
    amounts = [
        "0",
        "2.50",
        "2.49",
        "5",
        "5",
        "7.50",
        "10",
        "12.01",
        "50",
        "50.01",
        "-5",
        "-20",
        "-0.01",
    ]
    purchases = [
        purchase(
            purchase_id,
            maybe_null(sample_skewed(user_ids[:-4])),
            maybe_null(purchase_hour := sample_event_hour()),
            maybe_null(rng.choice(amounts)),
            sample_arrival_hour(purchase_hour),
        )
        for purchase_id in rng.sample(range(9000), 2400)
    ]
    members = [
        (
            user_id,
            maybe_null(date(2020, 1, 1) + timedelta(days=rng.randrange(900))),
            maybe_null(rng.choice([-1, 0, 19, 20, 35, 35, 64, 199]), 0.2),
            maybe_null(rng.choice(["F", "M", "X", " f ", "", " "]), 0.2),
            maybe_null(
                rng.choice([3e4, 5e4, 5e4, 7.25e4, 9e6, float("nan"), float("-inf")]),
                0.2,
            ),
        )
        for user_id in [*user_ids[:50], 100, 101]
    ]
    return {
        "offers": add_duplicates(offers),
        "offer_lines": lines,
        "members": members,
        "exposures": add_duplicates(exposures),
        "purchases": add_duplicates(purchases),
        "trial_assignments": add_duplicates(
            [(*row[:4], maybe_null(rng.random() < 0.4)) for row in exposures]
        ),
        "trial_purchases": add_duplicates([row[:4] for row in purchases[::2]]),
    }
