"""Tests for the column functions. Malformed values are synthetic test data."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from feedweir.functions import csv_text, keys, numbers, times
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``expected`` to its value."""

    def assert_mapping(column_fn, expected: dict, input_type: str = "string") -> None:
        input_df = make_df(
            spark, [(value,) for value in expected], f"value {input_type}"
        )
        assert (
            dict(
                collect_sorted_rows(input_df.select("value", column_fn(F.col("value"))))
            )
            == expected
        )

    return assert_mapping


def test_date_from_text(check):
    first_of_april = [
        "2022-04-01 02:31:00",
        "2022-4-1",
        "2022-04",
        " 2022-04-01 junk\t",
    ]
    invalid = [
        "2022-02-30 00:00:00",
        "01-04-2022",
        "2022/04/01",
        "2022-04-01_1",
        "0000",
        "",
        None,
    ]
    check(
        times.date_from_text,
        dict.fromkeys([*first_of_april, "2022-04-01T23:30:00-02:00"], date(2022, 4, 1))
        | dict.fromkeys([*invalid, "123456", "2022-04 01"])
        | {"2022": date(2022, 1, 1), "0001": date.min, "9999-12-31": date.max},
    )


def test_timestamp_from_nanos(check):
    epoch = datetime(1970, 1, 1)
    check(
        times.timestamp_from_nanos,
        {
            "1709251203930224648": datetime(2024, 3, 1, 0, 0, 3, 930224),
            "1709251199999999871": datetime(2024, 2, 29, 23, 59, 59, 999999),
            "1709251199999999872": datetime(2024, 3, 1),
            " 1.7092512E+18 ": datetime(2024, 3, 1),
            "1709251200000000.e3": datetime(2024, 3, 1),
            "1709251203": epoch + timedelta(microseconds=1709251),
            "0": epoch,
            "-1": epoch,
        }
        | dict.fromkeys(
            ["junk", "NaN", "Infinity", "1e400", "1e30", "17d", "0x1p3", "", None]
        ),
    )


def test_nanos_round_to_nearest_double_regardless_of_length(check):
    rng = random.Random(1)
    nanos = [
        str(rng.randrange(10**n, 2 * 10**n)) for n in (17, 18, 19) for _ in range(300)
    ]
    expected_micros = {text: int(float(text) / 1e9 * 1e6) for text in nanos}
    check(lambda col: unix_micros(times.timestamp_from_nanos(col)), expected_micros)


def test_date_and_hour_truncation_use_utc_including_before_epoch(check):
    recent = datetime(2024, 3, 1, 23, 59, 59, 999999)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 1)
    check(
        times.date_from_timestamp,
        {recent: recent.date(), pre_epoch: pre_epoch.date()},
        "timestamp",
    )
    expected_hours = {
        recent: datetime(2024, 3, 1, 23),
        pre_epoch: datetime(1969, 12, 31, 23),
    }
    check(times.hour_start, expected_hours, "timestamp")


def test_exact_time_parsers_accept_only_canonical_format(check):
    bad_formats = [
        "2024-03-01",
        "2024-3-01 10:00:00",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00\n",
    ]
    bad_values = ["2023-02-29 10:00:00", "2024-03-01 24:00:00", "0000-01-01 00:00:00"]
    check(
        times.exact_timestamp,
        {"2024-02-29 10:00:59": datetime(2024, 2, 29, 10, 0, 59)}
        | dict.fromkeys(bad_formats + bad_values),
    )
    bad_nanos = [
        "170925120393022464 ",
        "2709251203930224648",
        "1.09251203930224648",
        "1709251203",
    ]
    check(
        times.exact_nanos,
        {"1709251203930224648": 1709251203930224648} | dict.fromkeys(bad_nanos),
    )


def test_folder_day_parses_integer_without_date_validation(check):
    days = {
        "21-03-2024/a": 21,
        "31-02-2024/a": 31,
        "25-notes.csv": 25,
        "2024-03-21/a": 2024,
    }
    days |= {"5/a-b": 5, " +07 -x": 7, "9": 9}
    invalid = ["misc/a", "2_1/a", "-5/a", "21.5/a", "", "9\n", "٢١/a", "99999999999/a"]
    check(keys.folder_day, days | dict.fromkeys(invalid))


def test_prefixes_are_treated_as_literals(check):
    check(keys.folder_prefix, {"": "", "a": "a/", "a/": "a/"})
    check(lambda key: keys.rebase_key(key, lit("🌧/a"), lit("x_")), {"🌧/a2/b": "x_2/b"})
    check(
        lambda key: keys.flatten_key(key, "out/"),
        {"a/b/c d.csv": "out/c d.csv", "c": "out/c"},
    )
    check(lambda key: keys.starts_with_any(key, ["a_%"]), {"a_%b": True, "ab%": False})


def test_is_csv_file_rejects_hidden_names_at_any_depth(check):
    rejected = dict.fromkeys(
        ["_a.csv", "a/.b.csv", "a/_b/c.csv", "a.CSV", "a.csv/"], False
    )
    check(keys.is_csv_file, rejected | {"a_/b.c/d.csv": True})


def test_decode_key(check):
    decoded = {"a+b%3D1%2b": "a b=1+", "r%C3%A9sum%C3%A9": "résumé", "é%25": "é%"}
    decoded |= {quote(chr(code)): chr(code) for code in range(0, 0xD800, 97)}
    decoded |= {quote(chr(code)): chr(code) for code in range(0xFFFD, 0x110000, 4099)}
    malformed = [
        "100%",
        "%zz",
        "%+1",
        "%4",
        "%FF",
        "%C3",
        "%C0%80",
        "%ED%A0%80",
        "%C3%20%A9",
    ]
    check(keys.decode_key, decoded | dict.fromkeys(malformed))


def test_cast_cell_accepts_only_plain_numbers(check):
    integers = {"+7": 7, "007": 7} | dict.fromkeys([" 7", "7.0", "9223372036854775808"])
    check(lambda cell: numbers.cast_cell(cell, "bigint"), integers)
    decimals = {"5.": 5.0, "-.5e1": -5.0} | dict.fromkeys(
        ["NaN", "1d", "1 ", "ERR", "."]
    )
    check(lambda cell: numbers.cast_cell(cell, "double"), decimals)


def test_split_cells_round_trips_csv_writer_output(spark):
    rng = random.Random(2)

    def make_random_cell() -> str:
        return "".join(rng.choices('a ,"é\\', k=rng.randrange(5)))

    def format_csv_line(cells: list[str]) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(cells)
        return buffer.getvalue()

    rows = [
        [make_random_cell() for _ in range(rng.randrange(1, 6))] for _ in range(500)
    ]
    rows.append(['"a,' * 100_000, "end"])
    lines_df = make_df(
        spark,
        [(format_csv_line(row), row) for row in rows],
        "line string, cells array<string>",
    )
    assert lines_df.filter(
        ~csv_text.split_cells(F.col("line")).eqNullSafe(F.col("cells"))
    ).isEmpty()


def test_line_parsing_strips_line_endings_and_bom(check):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    cases = {
        f"{bom}a\r\n\r\n \nb": ["a", " ", "b"],
        f"{bom}\r\n\na\n": ["a"],
        bom: [],
        "": [],
    }
    lines = {text.encode(): expected for text, expected in cases.items()}
    check(csv_text.split_lines, lines, "binary")
    first_lines = {
        content: next(iter(expected), None) for content, expected in lines.items()
    }
    check(csv_text.first_line, first_lines, "binary")
