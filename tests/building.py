"""Builders for small test datasets. All applicants, files and payloads are synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from thinfile import schema
from thinfile.operators.lookup import BROADCAST_LIMIT_SETTING
from thinfile.sources.tables import TABLE_SCHEMAS

Record = dict[str, Any]

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=timezone.utc)
SKEWED_APPLICANT_ID = 7

STRESS_SPARK_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
    BROADCAST_LIMIT_SETTING: "0",
}

VALID_INPUTS = dict(
    zip(
        schema.INPUTS,
        (12, 900.0, 0.82, 7, 30, "urban", 38000.0, "farmer", 0.24, 0.68, 4),
    )
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_EDGE_CASE_VALUES = {
    "int": [None, -1, 0, 8, 17, 18, 100, 101, 2**31 - 1],
    "double": [None, math.nan, math.inf, -math.inf, -0.5, 0.0, 1.0, 1.01, 3e7],
    "string": [
        None,
        "",
        "Urban",
        "urban\n",
        " rural",
        "all",
        "unknown",
        'a, "b"\\',
        "ｄ",
        "🛵",
    ],
}
_EDGE_CASE_CSV_FIELDS = [
    "",
    '""',
    " 7 ",
    "12.0",
    "12.5",
    "1.2e+01",
    "+3",
    ".5",
    "5.",
    '"4"',
    '"1,250"',
    "NaN",
]
_EDGE_CASE_CSV_FIELDS += [
    "inf",
    "1e999",
    "1d",
    "0x10",
    "2147483648",
    "N/A",
    " ",
    "٣",
    'a"b',
    '"open',
    "#\\",
]


def make_arrow_table(table_name: str, rows: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns),
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[Record]) -> DataFrame:
    """Build a DataFrame with the named table's schema. See `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def applicant(applicant_id: int, **changes: Any) -> Record:
    """Build a valid applicant record labelled as repaid, with `changes` as overrides."""
    return {"applicant_id": applicant_id, **VALID_INPUTS, schema.LABEL: 1, **changes}


def request(
    request_id: int, minute: float = 0, applicant_id: int = 1, **changes: Any
) -> Record:
    """Build a valid request `minute` minutes after `BASE_TIMESTAMP`; `changes` override inputs."""
    timestamp = BASE_TIMESTAMP + timedelta(minutes=minute)
    return {
        "request_id": request_id,
        "applicant_id": applicant_id,
        "channel": "app",
        "sent_at": timestamp,
        "received_at": timestamp,
        "payload": json.dumps({**VALID_INPUTS, **changes}),
    }


def csv_line(cells: Iterable[Any]) -> str:
    """Format `cells` as a well-formed CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_tables(data_dir: Path, **tables: Sequence[Record]) -> str:
    """Write all tables as Parquet. Model tables default to small models, the rest to empty."""
    tables = {
        "model_terms": _make_model_terms(),
        "model_nodes": _make_model_nodes(),
        **tables,
    }
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write tables with missing values, ties, duplicates, boundary values and a skewed key."""
    rng = random.Random(seed)
    tables = {
        "applicants": _generate_applicants(rng),
        "applicant_lines": _generate_applicant_lines(rng),
        "applicant_updates": _with_duplicates(rng, _generate_updates(rng)),
        "score_requests": _with_duplicates(rng, _generate_requests(rng)),
        "upload_lines": _with_duplicates(rng, _generate_upload_lines(rng)),
        "prediction_history": _history(rng),
        "loan_outcomes": _with_duplicates(rng, _generate_outcomes(rng)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(data_dir, **tables)


def _random_inputs(rng: random.Random, odd_share: float = 0.35) -> Record:
    inputs = {
        schema.UPI: rng.randint(0, 30),
        schema.AMOUNT: round(rng.uniform(100, 2000), 2),
        schema.TIMELINESS: round(rng.uniform(0.2, 1), 1),
        schema.RECHARGE: rng.randint(0, 3),
        schema.AGE: rng.randint(18, 70),
        schema.LOCATION: rng.choice(schema.VALID_LOCATIONS),
        schema.INCOME: rng.choice([25_000.0, round(rng.lognormvariate(10, 0.7), 2)]),
        schema.OCCUPATION: rng.choice(["farmer", "farmer", "nurse", "café", "a=b"]),
        schema.SAVINGS: round(rng.uniform(0, 0.5), 2),
        schema.SPENDING: round(rng.uniform(0.3, 1.2), 2),
        schema.DELAY: rng.choice([0, 0, rng.randint(0, 40)]),
    }
    while rng.random() < odd_share:
        name = rng.choice(schema.INPUTS + schema.TEXT_INPUTS)
        inputs[name] = rng.choice(_EDGE_CASE_VALUES[schema.INPUT_TYPES[name]])
    return inputs


def _record(rng: random.Random) -> Record:
    return {
        **_random_inputs(rng),
        schema.LABEL: rng.choice([0, 0, 0, 1, 1, 1, 1, None, 2]),
    }


def _random_applicant_id(rng: random.Random) -> int:
    return rng.choice([SKEWED_APPLICANT_ID, rng.randint(1, 25), rng.randint(290, 320)])


def _with_duplicates(rng: random.Random, rows: list[Record]) -> list[Record]:
    return rows + rng.sample(rows, 20) + [rows[-1]] * (len(rows) // 2)


def _generate_applicants(rng: random.Random) -> list[Record]:
    duplicate_inputs = _random_inputs(rng, odd_share=0)
    return [
        {
            "applicant_id": applicant_id,
            **_record(rng),
            **(duplicate_inputs if applicant_id % 3 == 0 else {}),
        }
        for applicant_id in range(1, 301)
    ]


def _generate_noisy_csv_line(
    rng: random.Random, record: Record, columns: Sequence[str]
) -> str:
    values = (
        str(record.get(name, "extra, cell")).replace("\n", " ") for name in columns
    )
    cells = [csv_line([value]) for value in values]
    if rng.random() < 0.5:
        cells[rng.randrange(len(cells))] = rng.choice(_EDGE_CASE_CSV_FIELDS)
    line = ",".join(cells)
    return rng.choices(
        [line, line[:25], f"{line},", "", csv_line(columns)], [30, 1, 1, 1, 1]
    )[0]


def _generate_applicant_lines(rng: random.Random) -> list[Record]:
    quoted_header = ",".join(f'"{name}"' for name in schema.RECORD_COLUMNS)
    files = {
        name: [
            _generate_noisy_csv_line(rng, _record(rng), schema.RECORD_COLUMNS)
            for _ in range(num_rows)
        ]
        for name, num_rows in {"a/big.csv": 250, "a/BIG.csv": 3, "b/one.csv": 1}.items()
    }
    files.update(
        {"blank.csv": ["," * 11], "quoted.csv": [quoted_header], "header only.csv": []}
    )
    lines = [
        {"file_name": name, "line_no": line_no, "csv_line": line}
        for name, body in files.items()
        for line_no, line in enumerate([schema.HEADER_TEXT, *body], start=1)
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]


def _generate_upload_lines(rng: random.Random) -> list[Record]:
    headers = {
        "no header": list(schema.INPUTS),
        "broken header": list(schema.INPUTS),
        "header only": list(schema.INPUTS),
        "misspelled": [name.replace("age", "Age") for name in schema.INPUTS],
        "input twice": [*schema.INPUTS, schema.INCOME, "", "risk_score"],
        "shuffled": ["remarks, free", *rng.sample(schema.INPUTS, len(schema.INPUTS))],
    }
    rows = []
    for upload_id, (scenario, columns) in enumerate(headers.items()):
        num_rows = {"header only": 0, "shuffled": 120}.get(scenario, 25)
        lines = [csv_line(columns) + ('"' if scenario == "broken header" else "")]
        lines += [
            _generate_noisy_csv_line(rng, _random_inputs(rng, 0.1), columns)
            for _ in range(num_rows)
        ]
        rows += [
            {"upload_id": upload_id, "line_no": line_no, "csv_line": line}
            for line_no, line in enumerate(lines, start=1)
            if line_no > 1 or scenario != "no header"
        ]
    return rows


def _random_coarse_timestamp(rng: random.Random) -> datetime:
    """Sample from a few timestamps to force ties; some are a microsecond before midnight."""
    return BASE_TIMESTAMP + timedelta(
        days=rng.randrange(0, 391, 30), microseconds=-rng.randint(0, 1)
    )


def _generate_updates(rng: random.Random) -> list[Record]:
    return [
        {
            "update_id": update_id,
            "applicant_id": _random_applicant_id(rng),
            "updated_at": _random_coarse_timestamp(rng),
            "is_deleted": rng.random() < 0.2,
            **_record(rng),
        }
        for update_id in range(200)
    ]


def _random_payload(rng: random.Random) -> str | None:
    inputs = {
        name: (
            str(value)
            if isinstance(value, float) and not math.isfinite(value)
            else value
        )
        for name, value in _random_inputs(rng, 0.15).items()
    }
    if rng.random() < 0.3:
        edge_cases = ["12", " 1 ", 12.0, 0.5, True, [4], {"age": 30}, "NaN", "1,2"]
        inputs[rng.choice(schema.INPUTS)] = rng.choice(edge_cases)
    payload = json.dumps({"device": {"age": 2}, **inputs}, indent=rng.choice([None, 1]))
    invalid_payloads = [
        None,
        "",
        "{}",
        "null",
        payload[:-1],
        f"[{payload}]",
        f"{payload} x",
        f"{payload},{payload}",
    ]
    return rng.choice(invalid_payloads) if rng.random() < 0.1 else payload


def _generate_requests(rng: random.Random) -> list[Record]:
    rows = []
    for request_id in range(400):
        sent_at = BASE_TIMESTAMP + timedelta(minutes=rng.randrange(-600, 1500, 15))
        sent_at += timedelta(microseconds=rng.randint(0, 1))
        rows.append(
            {
                "request_id": request_id,
                "applicant_id": (
                    _random_applicant_id(rng) if rng.random() < 0.9 else None
                ),
                "channel": rng.choice(
                    ["app", "App ", "", "  ", None, "unknown", "form\t"]
                ),
                "sent_at": sent_at if rng.random() < 0.9 else None,
                "received_at": sent_at
                + timedelta(minutes=rng.choice([0, -5, 60, 61, 90_000])),
                "payload": _random_payload(rng),
            }
        )
    return [*rows, request(400, applicant_id=SKEWED_APPLICANT_ID)]


def _history(rng: random.Random) -> list[Record]:
    edge_cases = [
        None,
        math.nan,
        math.inf,
        -0.01,
        1.01,
        0.0,
        1.0,
        0.5,
        0.4,
        0.3999,
        0.7,
        0.29,
        0.57,
        0.58,
    ]
    versions = ["m1", "M1", None, "unknown", "rare"]
    return [
        {
            "prediction_id": prediction_id,
            "created_at": _random_coarse_timestamp(rng),
            "applicant_id": _random_applicant_id(rng) if rng.random() < 0.9 else None,
            "model_version": rng.choices(versions, [60, 20, 9, 9, 1])[0],
            **_random_inputs(rng, 0.1),
            "logged_probability": rng.choice(
                [rng.choice(edge_cases), round(rng.random(), 4)]
            ),
        }
        for prediction_id in range(400)
    ]


def _generate_outcomes(rng: random.Random) -> list[Record]:
    return [
        {
            "outcome_id": outcome_id,
            "prediction_id": rng.choice([3, rng.randrange(420), rng.randrange(420)]),
            "reported_at": _random_coarse_timestamp(rng),
            schema.LABEL: rng.choice([0, 0, 1, 1, 1, None, 2]),
        }
        for outcome_id in range(700)
    ]


def _make_model_terms() -> list[Record]:
    centers = (15, 900, 0.6, 2, 40, 30_000, 0.25, 0.7, 6, 14, 0.45, 0.2)
    weights = (0.4, -0.1, 0.5, 0.05, 0.1, 0.2, 0.3, -0.3, -0.2, 0.05, 0.1, -0.1)
    terms = [
        ("intercept", 0, 1, 0.2),
        *(
            (name, c, c / 2, w)
            for name, c, w in zip(schema.NUMERIC_FEATURES, centers, weights)
        ),
        ("location_type=rural", 0, 1, -0.3),
        ("location_type=urban", 0.5, 2, 0.1),
        ("occupation=farmer", 0, 1, -0.3),
        ("occupation=a=b", 0, 1, 0.4),
    ]
    return [dict(zip(("term", "center", "spread", "weight"), term)) for term in terms]


def _make_model_nodes() -> list[Record]:
    trees = [
        {1: ("leaf", 0.2)},
        {1: (schema.UPI, 8), 2: ("leaf", 0.01), 3: ("leaf", 0.9)},
        {
            1: ("occupation=farmer", 0.5),
            2: ("leaf", 0.7),
            3: ("financial_discipline_score", 0.4),
            6: ("leaf", 0.1),
            7: ("leaf", 0.6),
        },
    ]
    nodes = [
        {
            "model_name": model,
            "tree_no": tree_no,
            "node_no": node_no,
            "term": term,
            "node_value": value,
        }
        for model in ("random_forest", "boosted_trees")
        for tree_no, tree in enumerate(trees, start=1)
        for node_no, (term, value) in tree.items()
    ]
    return [{"node_id": node_id, **node} for node_id, node in enumerate(nodes)]
