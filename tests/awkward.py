"""Generators for small input tables with many edge cases. All data is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from snapledger.layout import CUSTOMER

HOT_KEY = "0000000007"

_NUMBERS = [f"{n:010d}" for n in range(36)] + ["7", "0000000003 ", "", "null", "Ü1"]
_DATES = [
    *(
        "2023-05-01",
        "2024-02-15",
        "2024-07-01",
        "9999-12-31",
        "0001-01-01",
        "1582-10-10",
    ),
    *(
        "2024-02-30",
        "0000-01-01",
        "2024-1-01",
        "2024-01-01\n",
        " 2024-01-01",
        "01.02.2024",
        "",
    ),
]
_WORDS = [
    *(
        "Müller",
        "Müller",
        "MÜLLER",
        " müller ",
        "a  b",
        "a b",
        "Straße",
        "STRASSE",
        "İz",
        "iz",
    ),
    *(
        "",
        " ",
        "null",
        "a|b",
        'say "hi"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "\t",
        "#x",
    ),
    *("﻿x", "\U0001f600", "～", "it's", "${x}", "long" * 600),
]
_CHOICES = {
    "entity_id": ["7100", "7100", "7200", "9999", "", "71000"],
    "gender_code": ["F", "M", "f", ""],
    "country_code": ["DE", "DE", "DE", "AT", "de", ""],
    "postal_code": ["01234", "99999", ""],
    "first_name": _WORDS[:6] + ["", "İz", "iz"],
    "birth_date": _DATES[:5] + ["01.02.2024", ""],
    "valid_from_date": _DATES,
    "valid_to_date": _DATES,
}
_PORTFOLIO_NUMBERS = [
    *("007", "+7", "-0", "-1", "99999", "100000", "12300001", "9" * 18, "9" * 19),
    *("1.0", "1e3", " 4", "4\r", "４", "+", ""),
]
_INDICATORS = [
    "XX",
    "xx",
    " ",
    "~$",
    "ABC",
    "Ä",
    "A-",
    "A\r",
    "\U0001f600\U0001f600",
    "",
]
_MODIFICATION_DATES = [
    *(
        "2011-01-02",
        "2011.01.01",
        "2018.01.02",
        "2018-01-03",
        "1999-08-13",
        "2016-01-01",
    ),
    *("2015-02.03", "2015-02-29", "0000-01-01", "20150203", "2015-02-03 ", ""),
]
# Daylight saving time starts on this date in the test session's time zone.
_START = datetime(2024, 3, 10)


def write_edge_case_tables(folder: str, seed: int, dates: int = 10) -> None:
    rng = random.Random(seed)
    days = [date(2024, 1, 1) + timedelta(days=20 * step) for step in range(dates)]
    customers = {number: _generate_row(rng, number) for number in _NUMBERS}
    commits = _generate_commits(rng)
    customer_columns = dict.fromkeys(CUSTOMER.columns, pa.string())
    timestamp = pa.timestamp("us")
    date32 = pa.date32()
    int64 = pa.int64()
    string = pa.string()
    severities_type = pa.list_(pa.struct({"validation": string, "severity": string}))
    portfolio_columns = dict.fromkeys(
        ("gs07_idempr", "gs07_idempr2", "gs07_cartetip", "gs07_fecmodi"), string
    )

    def write_table(name: str, rows: list[tuple], **column_types: pa.DataType) -> None:
        rng.shuffle(rows)
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, f"{folder}/{name}.parquet")

    snapshots = _with_ids(_generate_snapshots(rng, customers, days))
    write_table(
        "customer_snapshots",
        snapshots,
        record_id=int64,
        snapshot_date=date32,
        **customer_columns,
    )
    line_columns = {
        "line_id": int64,
        "file_date": date32,
        "file_name": string,
        "line_no": pa.int32(),
        "line_text": string,
    }
    write_table(
        "customer_lines",
        _with_ids(_generate_lines(rng, customers, days)),
        **line_columns,
    )
    write_table("customer_master", _generate_master(rng, customers), **customer_columns)
    deltas = _generate_deltas(rng, customers)
    write_table(
        "customer_deltas",
        deltas,
        change_id=int64,
        changed_at=timestamp,
        sent_at=timestamp,
        cdc=string,
        **customer_columns,
    )
    write_table(
        "customer_log",
        _generate_log(rng, customers, commits),
        snapshot_id=int64,
        change_type=string,
        **customer_columns,
    )
    write_table(
        "table_commits",
        commits,
        snapshot_id=int64,
        parent_id=int64,
        made_current_at=timestamp,
        operation=string,
    )
    tags = [
        (name, rng.choice(commits)[0])
        for name in ("2024_01_01", "2024_04_01", "2024_03_10", "é")
    ]
    write_table(
        "table_tags",
        [*tags, ("Twin", tags[0][1]), ("lost", 4)],
        tag_name=string,
        snapshot_id=int64,
    )
    requests = _generate_requests(rng, commits)
    write_table(
        "customer_requests",
        requests,
        request_id=int64,
        kind=string,
        customer_number=string,
        as_of=timestamp,
    )
    write_table(
        "portfolio_records",
        _with_ids(_generate_portfolio_records(rng)),
        record_id=int64,
        delivery_date=date32,
        **portfolio_columns,
    )
    write_table(
        "portfolio_lines",
        _with_ids(_generate_portfolio_lines(rng)),
        line_id=int64,
        delivery_date=date32,
        line_text=string,
    )
    write_table(
        "field_specs",
        _generate_field_specs(rng),
        field_name=string,
        target_name=string,
        is_nullable=pa.bool_(),
        min_value=string,
        max_value=string,
        formats=pa.list_(string),
        max_length=pa.int32(),
        severity=string,
        validation_severities=severities_type,
        consistency_checks=string,
        is_excluded=pa.bool_(),
        anonymization_strategy=string,
    )
    write_table(
        "evolving_lines", _with_ids(_generate_evolving_lines(rng, days)), **line_columns
    )


def _with_ids(rows: list[tuple]) -> list[tuple]:
    return [(3 * index, *row) for index, row in enumerate(rows)]


def _value(rng: random.Random, column: str) -> str | None:
    return None if rng.random() < 0.1 else rng.choice(_CHOICES.get(column, _WORDS))


def _generate_row(rng: random.Random, number: str | None) -> tuple:
    return tuple(
        number if c == "customer_number" else _value(rng, c) for c in CUSTOMER.columns
    )


def _mutate_row(rng: random.Random, row: tuple, probability: float = 1.0) -> tuple:
    if rng.random() >= probability:
        return row
    column = rng.choice(CUSTOMER.attributes)
    index = CUSTOMER.columns.index(column)
    return (*row[:index], rng.choice([None, _value(rng, column)]), *row[index + 1 :])


def _generate_snapshots(
    rng: random.Random, customers: dict, days: list[date]
) -> list[tuple]:
    current, rows = dict(customers), []
    rekeyed_customer = (
        "7100",
        None,
        "2023-05-01",
        None,
        "F",
        "Wan",
        "Derer",
        "1990-01-01",
        *[None] * 4,
    )
    for day_index, day in enumerate(days):
        snapshot_rows = [_generate_row(rng, None) for _ in range(rng.randint(1, 3))]
        if day_index != 5:
            for number in _NUMBERS:
                current[number] = _mutate_row(rng, current[number], 0.3)
                if rng.random() < 0.85:
                    num_copies = rng.choice([1, 1, 1, 2])
                    snapshot_rows += [
                        _mutate_row(rng, current[number], 0.2)
                        for _ in range(num_copies)
                    ]
            snapshot_rows += [
                _mutate_row(rng, current[HOT_KEY], 0.8) for _ in range(40)
            ]
            snapshot_rows.append(
                (rekeyed_customer[0], f"w{day_index % 3}", *rekeyed_customer[2:])
            )
        if day_index == 7:
            snapshot_rows = [(None, *row[1:]) for row in snapshot_rows]
        rng.shuffle(snapshot_rows)
        rows += [(day, *row) for row in snapshot_rows]
    return rows


def _generate_lines(
    rng: random.Random, customers: dict, days: list[date]
) -> list[tuple]:
    header = "|".join(CUSTOMER.columns)
    file_names = ["a.csv", "", "ü/../b=1 %20.csv", "n" * 300]
    lines_by_file = {(day, name): [] for day in days for name in file_names}
    for day, *row in _generate_snapshots(rng, customers, days):
        line = "|".join(value or "" for value in row).replace("\n", "")
        edge_cases = [
            line[:20],
            line + "|x",
            "",
            "  ",
            "\t",
            " \r",
            header,
            line + "\r",
            "﻿" + line,
        ]
        lines_by_file[day, rng.choice(file_names)].append(
            rng.choice(edge_cases) if rng.random() < 0.1 else line
        )
    rows = []
    for (day, name), lines in lines_by_file.items():
        first_line = rng.choice(
            [header, header, header.upper(), "﻿" + header, "", "7100|5"]
        )
        body = [] if day in days[5:6] else lines
        for line_no, line in enumerate([first_line, *body], start=1):
            rows.append((day, name, line_no, line + rng.choice(["\r", ""])))
    malformed_lines = [
        "7100|u1|\uffffx|b|F|Meier",
        "7100|u2" + "|f" * 21_000,
        '"7100|u3|\x00',
        "#7100|u4|\\",
    ]
    return rows + [
        (days[-1], file_names[0], 1000 + n, line)
        for n, line in enumerate(malformed_lines)
    ]


def _generate_evolving_lines(rng: random.Random, days: list[date]) -> list[tuple]:
    """Generate interleaved lines from files with schema drift: columns are added, dropped and re-added."""
    column_pool = [
        "city",
        "Town",
        " e.mail ",
        "É",
        "é",
        "`it's`",
        "",
        "city",
        "c0",
        "line_id",
        "${x}",
    ]
    values = {
        (number, name): rng.choice(["", "a", "b", " "])
        for number in _NUMBERS
        for name in column_pool
    }
    rows = []
    for day_index, day in enumerate(days):
        columns = rng.sample(column_pool, 0 if day_index == 6 else 6)
        lines = []
        for name in ("a.csv", "ü/b"):
            header = [
                *columns[rng.randint(0, 1) :],
                "other" if (day_index, name) == (3, "a.csv") else "Customer_Number",
            ]
            rng.shuffle(header)
            lines += [
                (day, name, 1, rng.choice(["", "\ufeff"]) + "|".join(header) + "\r")
            ] * (day_index != 8)
            for line_no, number in enumerate(
                rng.choices([*_NUMBERS, *[HOT_KEY] * 20], k=70), start=2
            ):
                values[number, rng.choice(column_pool)] = rng.choice(["", "a", "b"])
                fields = [values.get((number, column), number) for column in header]
                lines.append(
                    (
                        day,
                        name,
                        line_no,
                        "|".join([*fields, "extra"][: rng.choice([0, 3, *[7, 8] * 9])]),
                    )
                )
        rng.shuffle(lines)
        rows += [*lines, *[(day, "a.csv", 1, "a second|header")] * (day_index != 8)]
    return rows


def _generate_master(rng: random.Random, customers: dict) -> list[tuple]:
    rows = [
        _mutate_row(rng, row, 0.2) for row in customers.values() if rng.random() < 0.8
    ]
    rows += [_mutate_row(rng, row, 0.4) for row in rng.sample(rows, 8)]
    rows += [_mutate_row(rng, customers[HOT_KEY], 0.7) for _ in range(60)]
    return rows + [_generate_row(rng, None)] * 22


def _generate_deltas(rng: random.Random, customers: dict) -> list[tuple]:
    rows = []
    for change_id in rng.sample(range(1000), 260):
        number = rng.choice(
            [HOT_KEY, rng.choice([*_NUMBERS[10:], None, "new1", "new2"])]
        )
        row = _mutate_row(
            rng, customers.get(number) or _generate_row(rng, number), 0.35
        )
        step_minutes = 2 if number == HOT_KEY else 15
        changed_at = _START + timedelta(
            minutes=step_minutes * rng.randint(0, 30), microseconds=rng.randint(0, 1)
        )
        changed_at += timedelta(hours=rng.choice([0, 0, 2]))
        delay = timedelta(hours=rng.choice([0, 1, 1.0001, -3, 30, 55, 80, 200]))
        cdc = rng.choice([*"IIUUUUUDD", "u", None])
        rows += [(change_id, changed_at, changed_at + delay, cdc, *row)] * rng.choice(
            [1, 1, 2]
        )
    return rows


def _generate_commits(rng: random.Random) -> list[tuple]:
    return [
        (
            snapshot_id,
            None,
            _START + timedelta(hours=9 * rng.randint(0, 12) + 2.5),
            "overwrite",
        )
        for snapshot_id in rng.sample(range(5, 10**12), 22)
    ]


def _generate_log(
    rng: random.Random, customers: dict, commits: list[tuple]
) -> list[tuple]:
    row_pool = [
        _mutate_row(rng, row, 0.5)
        for row in list(customers.values())[:20]
        for _ in range(2)
    ]
    row_pool += [_mutate_row(rng, customers[HOT_KEY]) for _ in range(25)]
    snapshot_ids = [commit[0] for commit in commits[2:]] + [1, 2]
    change_types = ["INSERT"] * 6 + ["DELETE"] * 5 + ["insert"]
    return [
        (rng.choice(snapshot_ids), rng.choice(change_types), *rng.choice(row_pool))
        for _ in range(1200)
    ]


def _generate_requests(rng: random.Random, commits: list[tuple]) -> list[tuple]:
    rows = []
    for request_id in range(150):
        number = rng.choice([HOT_KEY, rng.choice([*_NUMBERS, None])])
        offset = timedelta(
            microseconds=rng.choice([0, 1, -1]), days=rng.choice([0, 0, 0, 9, -9])
        )
        as_of = None if rng.random() < 0.2 else rng.choice(commits)[2] + offset
        kind = rng.choice(["lookup"] * 5 + ["erase", "Erase"])
        rows += [(request_id, kind, number, as_of)] * rng.choice([1, 1, 2])
    return rows


def _generate_portfolio_records(rng: random.Random) -> list[tuple]:
    def sample_value(
        valid_value: str, edge_cases: list[str], noise_rate: float
    ) -> str | None:
        return (
            rng.choice([*edge_cases, None])
            if rng.random() < noise_rate
            else valid_value
        )

    rows = [(date(2019, 1, 1), None, "1", "A", None)]
    for year, noise_rate in ((2015, 0.1), (2020, 0.0), (2021, 0.15), (2022, 0.7)):
        day = date(year, 6, 1)
        for index in range(120):
            company_id, secondary_id = (
                sample_value(str(n), _PORTFOLIO_NUMBERS, noise_rate)
                for n in (500 + index, 3)
            )
            indicator = sample_value(rng.choice("AB"), _INDICATORS, noise_rate)
            rows.append(
                (
                    day,
                    company_id,
                    secondary_id,
                    indicator,
                    sample_value("2014.05.06", _MODIFICATION_DATES, 2 * noise_rate),
                )
            )
        rows += [
            (day, company_id, "0", "XX", None)
            for company_id in ("0", "+0", "00") * 8
            if noise_rate
        ]
    return rows


def _generate_portfolio_lines(rng: random.Random) -> list[tuple]:
    rows = [(date(2023, 1, 1), "﻿5\t1\tA\t"), (date(2023, 2, 1), "")]
    for day, *fields in _generate_portfolio_records(rng):
        line = "\t".join(value or "" for value in fields)
        edge_cases = [
            "",
            " ",
            "\t\t\t",
            line + "\t",
            line + "\r",
            line.replace("\t", ";"),
            '"' + line,
        ]
        rows.append((day, rng.choice(edge_cases) if rng.random() < 0.1 else line))
    return rows


def _generate_field_specs(rng: random.Random) -> list[tuple]:
    formats = [
        None,
        [],
        ["[0-9]+"],
        ["(", "[A-Z]{2}"],
        ["["],
        [None, "F|M"],
        ["[0-9-]{10}", ".*'s"],
    ]
    severity_overrides = [
        None,
        [
            None,
            {"validation": "format", "severity": None},
            {"validation": "format", "severity": "x"},
        ],
        [
            {"validation": "length", "severity": "Error"},
            {"validation": "length", "severity": "y"},
        ],
        [
            {"validation": "MAXVALUE", "severity": "Warning"},
            {"validation": None, "severity": "z"},
        ],
    ]
    checks = [
        None,
        "",
        "<= $valid_to_date;>$city",
        " <>  it's ; <=;known;= $nobody;=<x",
        ">${x};<a\\",
    ]
    rows = [("entity_id", "owner", False, *[None] * 9)]
    for name in [*CUSTOMER.columns[1:-1], "fax", "CITY"]:
        rows.append(
            (
                name,
                rng.choice(
                    [
                        None,
                        f"{name} new.`x`",
                        name.upper(),
                        "twice",
                        "snapshot_date",
                        "",
                    ]
                ),
                rng.choice([True, True, None, name != "last_name"]),
                rng.choice([None, "2000", "CurrentDate", "it's"]),
                rng.choice([None, "CurrentDate", "～"]),
                rng.choice(formats),
                rng.choice([None, 10, 40]),
                rng.choice([None, "Warning", "error", ""]),
                rng.choice(severity_overrides),
                rng.choice(checks),
                rng.choice([None, False, False, True]),
                rng.choice([None, "RaNdOm", "none"]),
            )
        )
    return rows
