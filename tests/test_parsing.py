"""Test number, CSV line and JSON payload parsing. All malformed inputs are synthetic."""

import csv
import itertools
import json

import pytest
from pyspark.sql import functions as F

from tests.building import VALID_INPUTS, csv_line, settings, table
from thinfile import schema
from thinfile.functions.csv_text import parse_csv_line
from thinfile.functions.numbers import finite, parse_number, whole
from thinfile.operators.parsing import parse_lines_by_header, parse_requests
from thinfile.plans.intake.requests import validate_requests
from thinfile.sources.tables import create_local_dataframe

VALID_PAYLOAD = json.dumps(VALID_INPUTS)


def overriding(member):
    """Return the valid payload with the given JSON member appended verbatim."""
    return f"{VALID_PAYLOAD[:-1]}, {member}}}"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_accepts_only_finite_decimals(spark, ansi):
    expected = {
        " 7 ": (7.0, 7),
        "-0.5": (-0.5, None),
        "1.2e+03": (1200.0, 1200),
        "+12.0": (12.0, 12),
        ".5": (0.5, None),
        "5.": (5.0, 5),
        "-2147483648": (-(2.0**31), -(2**31)),
        "2147483648": (2.0**31, None),
    }
    invalid_inputs = (
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "1e999",
        "1,250",
        "1d",
        "0x1p3",
        "1e",
        "7\n",
        "\t7",
        "٣",
    )
    for text in invalid_inputs:
        expected[text] = (None, None)
    number = parse_number(F.col("text"))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_local_dataframe(spark, zip(expected), "text string")
        rows = df.select("text", finite(number), whole(number)).collect()
    assert {text: (double, integer) for text, double, integer in rows} == expected


def reference_parse_csv_line(line):
    """Return the parsed cells, or None if no valid quoting of them reproduces the line exactly."""
    cells = next(csv.reader([line])) or [""]
    quoting_variants = [
        ['"' + cell.replace('"', '""') + '"']
        + ([] if set(cell) & set('",') else [cell])
        for cell in cells
    ]
    return (
        cells if line in map(",".join, itertools.product(*quoting_variants)) else None
    )


def test_csv_parser_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('a," ', repeat=n)
    ]
    parsed_df = create_local_dataframe(spark, zip(lines), "line string").select(
        "line", parse_csv_line(F.col("line"))
    )
    assert dict(parsed_df.collect()) == {
        line: reference_parse_csv_line(line) for line in lines
    }


def test_long_csv_lines_are_parsed_without_truncation(spark):
    cells = ['say "a,b" \\' * 20_000, *["x"] * 20_000]
    df = create_local_dataframe(
        spark, zip([csv_line(cells), csv_line(cells) + '"']), "line string"
    )
    assert [row[0] for row in df.select(parse_csv_line(F.col("line"))).collect()] == [
        cells,
        None,
    ]


def test_extra_cells_for_well_formed_and_malformed_lines(spark):
    expected = {
        (1, 1, 'note,age,,"a,b",age'): (True, ["note=note", "=", "a,b=a,b", "age=age"]),
        (1, 2, '"x ""y""",30,z,,31'): (True, ['note=x "y"', "=z", "a,b=", "age=31"]),
        (1, 3, "x,30,z"): (False, ["note=x", "=z", None, None]),
        (1, 4, "x,30,z,w,31,more"): (False, ["note=x", "=z", "a,b=w", "age=31", None]),
        (1, 5, ""): (False, ["note=", None, None, None]),
        (1, 6, 'x",30,z,w,31'): (None, None),
        (1, 7, None): (None, None),
        (2, 1, "age"): (True, []),
        (3, 1, '"age'): (None, None),
        (3, 2, "30"): (None, None),
        (4, 2, "30"): (None, None),
        (None, 1, "age"): (None, None),
    }
    lines_df = create_local_dataframe(
        spark, [*expected] * 2, "upload_id bigint, line_no int, csv_line string"
    )
    rows = parse_lines_by_header(lines_df, [schema.AGE]).collect()
    assert len(rows) == len(expected)
    assert {row[:3]: (row.fits_header, row.extra_cells) for row in rows} == expected


def test_payload_validation_reports_expected_violations(spark):
    malformed = [
        None,
        "",
        " ",
        "null",
        "12",
        '"text"',
        "[]",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + "x",
    ]
    malformed += [
        VALID_PAYLOAD + "]",
        VALID_PAYLOAD + VALID_PAYLOAD,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        VALID_PAYLOAD + ',{"seal":"1"}]',
    ]
    malformed += [
        VALID_PAYLOAD.replace('"', "'"),
        overriding('"x": NaN'),
        overriding('"x": 01'),
    ]
    accepted = [
        VALID_PAYLOAD,
        f" \n{VALID_PAYLOAD}\t",
        overriding(f'"remarks": "{"long " * 20_000}"'),
    ]
    accepted += map(
        overriding, ['"age": 3e1', '"age": " 30 "', '"x": {"age": 1}', '"Age": 1']
    )
    accepted += [
        overriding('"occupation": "12"'),
        overriding('"seal": 1'),
        '{"age": 1,' + VALID_PAYLOAD[1:],
    ]
    expected = dict.fromkeys(malformed, ["payload"]) | dict.fromkeys(accepted, [])
    for value in ("17", "30.5", "null", "true", "[30]", '"NaN"', "1e999"):
        expected[overriding(f'"age": {value}')] = [schema.AGE]
    for value in ("12", "1e999", "true", "null", '["nurse"]', '{"a": 1, "a": 2}'):
        expected[overriding(f'"occupation": {value}')] = [schema.OCCUPATION]
    expected["{}"] = list(schema.INPUTS)

    payloads = list(expected)
    requests = [
        {"request_id": n, "payload": payload} for n, payload in enumerate(payloads)
    ]
    results = validate_requests(table(spark, "score_requests", requests)).collect()
    assert {payloads[row.request_id]: row.violations for row in results} == expected
    assert all(row.accepted == (not row.violations) for row in results)


def test_payload_parsing_preserves_strings(spark):
    occupations = [
        "",
        ' a "b" \\ ',
        "cook\nhelper",
        "café",
        "café",
        "rider 🛵",
        "null",
    ]
    requests = [
        {"payload": json.dumps({**VALID_INPUTS, "occupation": o})} for o in occupations
    ]
    parsed = parse_requests(table(spark, "score_requests", requests)).collect()
    assert [row.occupation for row in parsed] == occupations
