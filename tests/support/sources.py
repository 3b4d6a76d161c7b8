"""Synthetic source tables for tests. No row describes a real flight, aircraft or company."""

import csv
import io
from datetime import date, timedelta
from math import inf, nan
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from starmill.sources.layouts import (
    AIRCRAFT_DB,
    AIRPORTS,
    FLIGHTS,
    LAYOUTS,
    REGISTRY,
    column_name,
)
from starmill.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
}
DELAY_CAUSES = (
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
)

EDGE_CASE_MINUTES = [
    None,
    0.0,
    -0.0,
    0.005,
    -0.005,
    0.125,
    14.994,
    14.995,
    15.0,
    2.675,
    -3.0,
    99999999.99,
    1e8,
    1e30,
    inf,
    nan,
]
EDGE_CASE_AIRPORTS = [
    None,
    "",
    " ",
    " HUB ",
    "hub",
    "10397",
    "HUBHUBHUB",
    "ZZZ",
    "\tHUB",
    "ÅÄÖ",
]
EDGE_CASE_FLIGHT_VALUES = {
    "year": [None, 0, -2024, 1, 999, 1582, 9999, 10000, 2**31 - 1],
    "month": [None, 0, 13, -1, 2],
    "day": [None, 0, 30, 31, 32],
    "day_of_week": [None, 9],
    "airline": [None, "", " AA", "aa", "AAX", "QQ", "🛫🛬🛩"],
    "flight_number": [None, "", " 7 ", "12345678901234"],
    "tail_number": [
        None,
        "",
        "  ",
        "n1",
        " 2 ",
        "\tN3",
        "UNKNOWN",
        " " * 29 + "45",
        "N" + "9" * 40,
    ],
    "origin_airport": EDGE_CASE_AIRPORTS,
    "destination_airport": EDGE_CASE_AIRPORTS,
    "scheduled_departure": [
        None,
        0.0,
        5.0,
        459.0,
        2400.0,
        1275.0,
        10730.0,
        815.9,
        -1.0,
        1e12,
        inf,
        nan,
    ],
    "distance": [None, 0, -5, 2**31 - 1],
    "cancelled": [None, 1, 1, 2, -1],
    "diverted": [None, 1, 1, 2],
    "cancellation_reason": ["A", "B", "C", "D", " B", "", "a", "Eh"],
    **dict.fromkeys(
        (
            "departure_delay",
            "taxi_out",
            "air_time",
            "taxi_in",
            "arrival_delay",
            *DELAY_CAUSES,
        ),
        EDGE_CASE_MINUTES,
    ),
}
EDGE_CASE_MANUFACTURERS = [
    None,
    "",
    " ",
    "\t",
    "INC",
    "The Co.",
    "BOEING",
    "the boeing company",
    "Bellanca",
    "PIPER/CESSNA",
    "HAWKER_X",
    "X HAWKER",
    "ÉBELL",
    "MCDONNELL-BOEING",
    "AMDDX",
    "S.A. ZORVAK CO.",
    "ZORVAKINC",
    "ZORVAK INC",
    "ZORVAKLLC INC",
    " zorvak\u00a0",
    "ZORVAK AERO WORKS",
    "ZORVAK AERO WORK",
    "WORKS AERO ZORVAK",
    "ZORVAK AERO WORKS, LTD.",
    "ZORVAKK AERO WORKS",
    "OLD WIDGET PLANES",
    "COLD WIDGET PLANES",
    "GOLD WIDGET PLANES",
    "Großflug GmbH",
    "GROSSFLUG",
    'QUOTE "AIR", INC',
    "BACK\\SLASH",
    "NULL",
    "飛行機 工場",
    "飛行機 工場 二",
    "𝐀𝐁𝐂 AIR",
    "VERY LONG " * 20,
]
EDGE_CASE_BUILT_DATES = [
    None,
    "",
    "1969-12-31",
    "1970",
    "19991231",
    "01/02/2000",
    " 2015-06-01 ",
    "2016-02-29",
    "2015-02-29",
    "0001-01-01",
    "1899-12-31",
    "1900-01-01",
    "2024",
    "2025",
    "2015-1-1",
    "13/01/2015",
    "2015-01-01 10:00",
    "1582-10-10",
    "0000",
    "soon",
]

# Deliberately malformed CSV fields.
MALFORMED_FIELDS = [
    "",
    '""',
    "NA",
    '"NULL"',
    " NA",
    "#N/A N/A",
    "abc",
    "1.5",
    " 7 ",
    "+3",
    "1e3",
    "5.",
    ".5",
    "99999999999",
    "٣",
    '"a,b"',
    '"say ""hi"""',
    '""""',
    'a"b',
    '"a"b',
    ' "a"',
    '"open',
    "x,y",
    "back\\",
    '"back\\"',
    "#hash",
    "\t1",
]


def make_flight(**overrides):
    """Build a flight report from valid defaults and the given overrides."""
    defaults = dict.fromkeys(FLIGHTS.columns) | {
        "year": 2024,
        "month": 3,
        "day": 4,
        "day_of_week": 1,
        "airline": "AA",
        "flight_number": "1",
        "tail_number": "N1",
        "origin_airport": "HUB",
        "destination_airport": "BBB",
        "scheduled_departure": 900.0,
        "departure_delay": 1.0,
        "taxi_out": 10.0,
        "air_time": 60.0,
        "distance": 400,
        "taxi_in": 5.0,
        "arrival_delay": 2.0,
        "diverted": 0,
        "cancelled": 0,
        "delivered_on": date(2024, 3, 5),
    }
    return defaults | overrides


def make_arrow_table(table_name, rows):
    """Build an Arrow table with a source table's schema. Rows are dicts, and omitted columns become null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def make_source_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_sources(folder, **tables):
    """Write all source tables as Parquet and return the directory path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def to_csv_fields(layout, row):
    """Serialize the row's values as CSV fields, in layout order."""
    fields = []
    for field in layout.fields:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            [row.get(column_name(field)), None]
        )
        fields.append(buffer.getvalue().removesuffix(","))
    return fields


def write_csv(path, layout, rows):
    """Write a CSV file with a header. Each row is either a dict or a raw line written verbatim."""
    lines = [
        row if isinstance(row, str) else ",".join(to_csv_fields(layout, row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in [",".join(layout.fields), *lines]), "utf-8"
    )


def write_delivery(folder, **sources):
    """Write one CSV file per source and return the directory path. Omitted sources get a header-only file."""
    for layout in LAYOUTS:
        write_csv(
            folder / layout.name / f"{layout.name}.csv",
            layout,
            sources.get(layout.name, []),
        )
    return str(folder)


def generate_edge_case_tables():
    """Generate all source tables with many boundary values, nulls, duplicates and skewed keys."""
    rng = Random(1)
    flights = _generate_flights(rng, 1500)
    registry = _generate_registry(rng, 0, 25)
    aircraft_db = _generate_aircraft_db(rng)
    airports = [
        {
            "iata_code": code,
            "airport": name,
            "city": city,
            "state": "NA",
            "country": " USAX",
        }
        for code, name, city in [
            ("HUB", "Hub Field", "Hubton"),
            ("BBB", "Bee Field", None),
            ("BBB", "Bee Strip", "Beeville"),
            (" CCCX", "C" * 90, "Cé " * 20),
            ("CCCY", None, "Ceetown"),
            ("DDD", "Dee", None),
            (None, "No code", "X"),
            (" ", "Blank", "Blankton"),
            ("ÅÄÖ", "Accents", "Ö"),
            ("EEE", "Unused", "Eeton"),
        ]
    ]
    return {
        "raw_flights": flights,
        "raw_airports": airports,
        "raw_registry": registry,
        "raw_aircraft_db": aircraft_db,
        "airlines": [
            {"iata_code": code, "airline": name}
            for code, name in [
                ("AA", "Virgin America"),
                ("BB", None),
                ("CC", "Sea Air"),
                ("", "Blank Air"),
                ("XX", "Idle"),
            ]
        ],
        "mfr_aliases": [
            {"mfr_raw": raw_name, "mfr_clean": clean_name}
            for raw_name, clean_name in [
                ("BOEING", "Boeing"),
                ("ZORVAK INC", "Zorvak"),
                ("ZORVAK CO", "A Zorvak"),
                ("BELLANCA", None),
                ("INC", "Inc"),
                ("GROSSFLUG", ' Gross, "flug" ' * 4),
                ("RETIRED NAME", "Retired"),
                ("OLD WIDGET PLANES", ""),
            ]
        ],
        "flights_csv": _generate_archive(rng, FLIGHTS, _generate_flights(rng, 200)),
        "airports_csv": _generate_archive(rng, AIRPORTS, airports * 4),
        "registry_csv": _generate_archive(
            rng, REGISTRY, registry[:20] + _generate_registry(rng, 15, 45)
        ),
        "aircraft_db_csv": _generate_archive(rng, AIRCRAFT_DB, aircraft_db),
    }


def _generate_flights(rng, count):
    days = [
        date(2023, 12, 29) + timedelta(start + offset)
        for start in (0, 60, 90, 182, 212, 244)
        for offset in (0, 1, 3, 6, 7)
    ]
    reports = []
    for _ in range(count):
        day = rng.choice(days)
        delay = float(rng.choice([-5, 0, 14, 15, 16, 40, 90]))
        report = make_flight(
            year=day.year,
            month=day.month,
            day=day.day,
            day_of_week=day.isoweekday(),
            airline=rng.choice(["AA", "AA", "BB", "CC"]),
            flight_number=str(rng.randrange(9)),
            tail_number=f"N{rng.choice([1, rng.randrange(45)])}",
            origin_airport=rng.choice(["HUB", "HUB", "BBB", "CCC", "DDD"]),
            destination_airport=rng.choice(["HUB", "HUB", "BBB", "CCC", "DDD"]),
            scheduled_departure=float(rng.randrange(24) * 100 + rng.choice([0, 59])),
            departure_delay=delay + rng.randrange(-3, 3),
            arrival_delay=delay,
            delivered_on=day
            + timedelta(rng.choice([-1, 0, 1, 1, 2, 3, 7, 8, 30, 31, 70])),
            **(
                {"airline_delay": delay - 5, "weather_delay": 5.0}
                if delay >= 15
                else {}
            ),
        )
        report |= {
            column: rng.choice(values)
            for column, values in EDGE_CASE_FLIGHT_VALUES.items()
            if rng.random() < 0.05
        }
        reports.append(report)
        while rng.random() < 0.15:
            redelivery = {
                "delivered_on": report["delivered_on"]
                + timedelta(rng.choice([0, 0, 1, 40, 150]))
            }
            reports.append(
                report
                | redelivery
                | rng.choice([{}, {"taxi_in": None}, {"arrival_delay": 77.0}])
            )
    return reports + [make_flight()] * (count // 3)


def _generate_registry(rng, start_number, stop_number):
    n_numbers = [
        template.format(number)
        for number in range(start_number, stop_number)
        for template in ("{}", " n{} ")
    ]
    return [
        {
            "n_number": rng.choice([*n_numbers, None, "", "9" * 12, "9" * 13]),
            "mfr": manufacturer,
            "model": rng.choice([None, "", " m-1 ", "M-1", "model " * 9]),
            "type_eng": rng.choice([None, *range(-1, 13)]),
            "ac_weight": rng.choice(
                [None, "CLASS 1", " class 2", "CLASS 3", "CLASS 4", "CLASS 5"]
            ),
            "no_seats": rng.choice(
                [None, -1, 0, 3, 4, 20, 21, 100, 101, 250, 251, 400, 401]
            ),
        }
        for manufacturer in EDGE_CASE_MANUFACTURERS
    ]


def _generate_aircraft_db(rng):
    registrations = [
        template.format(number)
        for number in range(10, 40)
        for template in ("N{}", "n-{}", "N{} ")
    ]
    edge_cases = [
        None,
        "",
        "D-EABC",
        "N1+",
        "-N1",
        " ngnd ",
        "N-GND",
        "NSERV",
        "NTWR",
        "N" + "9" * 12,
        "N" + "9" * 13,
    ]
    records = [
        {
            "registration": registration,
            "manufacturericao": rng.choice([None, "ZORVAK", "CESSNA"]),
            "manufacturername": rng.choice(EDGE_CASE_MANUFACTURERS),
            "model": rng.choice([None, "m-1", "M-2"]),
            "built": rng.choice(EDGE_CASE_BUILT_DATES),
        }
        for registration in registrations + edge_cases
    ]
    return records + [
        record | rng.choice([{}, {"manufacturername": None}])
        for record in rng.sample(records, 20)
    ]


def _generate_archive(rng, layout, rows):
    header = ",".join(layout.fields)
    files = {
        "plain.csv": [header, "", " ", header],
        "odd 100% + é.csv": [header],
        "header only.csv": [header],
    }
    for row in rows:
        fields = to_csv_fields(layout, row)
        if rng.random() < 0.4:
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
        files[rng.choice(list(files)[:2])].append(",".join(fields))
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
