"""Tests for parsing transfer lines. The malformed lines are synthetic."""

import csv
import io
import random
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from ledgerlens.operators.ingest.lines import LINE_FIELDS, parse_lines
from ledgerlens.sources.tables import read_table
from tests.support import write_tables

VALID_LINE = "2022/09/01 00:20,001,A,002,B,10.00,Euro,11.00,US Dollar,Wire,0"


def make_line(**fields: str) -> str:
    return ",".join(
        {**dict(zip(LINE_FIELDS, VALID_LINE.split(","))), **fields}.values()
    )


@pytest.fixture
def parse(spark, tmp_path):
    def parse_and_collect(lines) -> list[dict]:
        rows = [("f", line_no, line) for line_no, line in enumerate(lines)]
        lines_df = read_table(
            spark, write_tables(tmp_path, transfer_lines=rows), "transfer_lines"
        )
        return sorted(
            parse_lines(lines_df).toArrow().to_pylist(), key=lambda row: row["line_no"]
        )

    return parse_and_collect


def test_received_fields_precede_sent_fields(parse):
    (row,) = parse([VALID_LINE])
    assert (row["amount_received"], row["currency_received"]) == (
        Decimal("10.00"),
        "Euro",
    )
    assert (row["amount_sent"], row["currency_sent"]) == (Decimal("11.00"), "US Dollar")


def test_reject_reason_is_first_failed_check(parse):
    bad_timestamps = [
        "2022-09-01 00:20",
        "2022/02/29 00:00",
        "2022/09/01 00:20:11",
        "2022/09/01 24:00",
    ]
    bad_timestamps += [
        "2022/09/01 00:60",
        "22/09/01 00:20",
        "0000/01/01 00:00",
        "２０２２/09/01 00:20",
    ]
    bad_timestamps += ["2022/00/01 00:00", "2022/09/0100:20", "2022/09/01 00:20", ""]
    bad_amounts = [
        "abc",
        "",
        "nan",
        "-inf",
        "1e18",
        "999999999999999999",
        "1e999",
        "1_000",
        "0x10",
    ]
    bad_amounts += ["1.5d", ".", "1e", "- 1", "١٢"]
    lines_by_reason = {
        "short_row": ["", VALID_LINE[:-2], '"1,2,3,4,5,6",7,8,9,10,11', "x"],
        "bad_timestamp": [
            make_line(txn_time=timestamp, amount_sent="x")
            for timestamp in bad_timestamps
        ],
        "bad_amount": [
            make_line(amount_received=amount, is_laundering="x")
            for amount in bad_amounts
        ],
        "bad_flag": [
            make_line(is_laundering=flag) for flag in ["1.0", "yes", "", "+", "1 1"]
        ],
        None: [
            VALID_LINE + ",extra",
            VALID_LINE + ',"' + 'a,""' * 50_000 + '"',
            make_line(form_of_payment=""),
        ],
    }
    expected = {
        line: reason for reason, lines in lines_by_reason.items() for line in lines
    }
    assert {
        row["line_text"]: row["reject_reason"] for row in parse(expected)
    } == expected


def test_timestamps_are_timezone_naive_and_zero_padding_is_optional(parse):
    expected = {
        "2022/9/1 0:5": datetime(2022, 9, 1, 0, 5),
        "\t2024/02/29 \t 23:59 ": datetime(2024, 2, 29, 23, 59),
        "2022/09/11 00:30": datetime(2022, 9, 11, 0, 30),
        "0001/01/01 00:00": datetime(1, 1, 1),
        "1582/10/10 12:00": datetime(1582, 10, 10, 12),
        '"9999/12/31 23:59"': datetime(9999, 12, 31, 23, 59),
    }
    rows = parse(make_line(txn_time=text) for text in expected)
    assert [row["txn_time"] for row in rows] == list(expected.values())


def test_nonzero_integer_flag_parses_as_true(parse):
    expected = {"0": False, "-00": False, " 1 ": True, "-3": True, "1" + "0" * 40: True}
    rows = parse(make_line(is_laundering=text) for text in expected)
    assert [row["is_laundering"] for row in rows] == list(expected.values())


def test_amounts_round_exact_double_value_to_nearest_cent(parse):
    rng = random.Random(3)
    amounts = [
        "2.675",
        "0.125",
        "0.375",
        "0.005",
        "-0.004",
        "1e3",
        "+.5",
        "7.",
        "\v1\f",
        "1e-400",
    ]
    amounts += ["999999999999999900", "0.995", "-0.995", "4503599627370496.5", "1E+17"]
    amounts += [
        f"{rng.randrange(10 ** rng.randint(1, 15))}.{n % 100:02}5" for n in range(5000)
    ]
    amounts += [
        repr(rng.uniform(-1, 1) * 10 ** rng.randint(-4, 18)) for _ in range(5000)
    ]
    expected = [
        Decimal(float(amount)).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        for amount in amounts
    ]
    assert [
        row["amount_sent"]
        for row in parse(make_line(amount_sent=amount) for amount in amounts)
    ] == expected


def test_string_fields_round_trip_through_csv_writer(parse):
    rng = random.Random(4)
    columns = [
        "source_bank",
        "source_account",
        "dest_bank",
        "dest_account",
        "form_of_payment",
    ]
    expected, lines = [], []
    for _ in range(1000):
        fuzzed = {
            name: "".join(rng.choices('a ,"\\é😀', k=rng.randrange(5)))
            for name in columns
        }
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        fields = {**dict(zip(LINE_FIELDS, VALID_LINE.split(","))), **fuzzed}
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields.values())
        expected.append({**fuzzed, "reject_reason": None})
        lines.append(buffer.getvalue())
    assert [
        {name: row[name] for name in expected[0]} for row in parse(lines)
    ] == expected
