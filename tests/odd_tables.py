"""Generators for small versions of all input tables, much dirtier than production data.

All data is synthetic, including the deliberately corrupted text and bytes.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from sunledger.functions.territory import SITES
from sunledger.sources.schemas import TABLE_SCHEMAS
from tests.support import parse_utc, write_parquet

STATIONS = [
    (1, "Pool", -34.04, 151.1, "New South Wales", "Harbour", 10),
    (2, "Oval", -34.06, 151.12, "New South Wales", "Harbour", None),
    (3, "Oval", -34.0, 151.05, "New South Wales", None, 30),
    (4, "Depot", -34.1, 151.2, "New South Wales", "Ölberg", 5),
    (5, "Clinic", -37.73, 145.1, "Victoria", "Plains", 80),
    (6, "Silent", -20.0, 135.0, "Northern Territory", "Outback", 400),
    (7, "Far", -27.45, 153.03, "Tasmania", "Coast", 1),
]
UNLISTED_POSITIONS = [(-34.041, 151.101), (0.0, 0.0), (151.1, -34.04), (-12.5, 131.0)]
DISTRICTS = ("Harbour", "Ölberg", "Plains", "Outback", "Coast", "Harbour ", None)
TERRITORIES = (
    "New South Wales",
    "Victoria",
    "Queensland",
    "Northern Territory",
    "Australia",
    None,
)
CITIES = [
    ("Alpha", 45.0, 19.0, 120),
    ("Zürich", 47.0, 8.0, -570),
    ("Two Words", 0.0, 0.0, 0),
]

_BAD_NUMBERS = (
    None,
    "",
    " ",
    "NaN",
    "inf",
    "n/a",
    "3,20",
    "1e999",
    "2f",
    "0x1p3",
    "-999",
    "1 2",
)
_BAD_TIMES = (
    None,
    "",
    "2015-02-30 10:00:00",
    "15/01/2014 10:00",
    "2014-1-5",
    "2014-01-155",
    "ts",
)


def _random_number_string(rng: random.Random, value: float) -> str | None:
    variants = (
        f"{value}",
        f" {value} ",
        f"{value:.4f}",
        f"{value:e}",
        rng.choice(_BAD_NUMBERS),
    )
    return rng.choices(variants, weights=(20, 1, 1, 1, 1))[0]


def _random_timestamp_string(rng: random.Random, timestamp: datetime) -> str | None:
    day = f"{timestamp:%Y-%m-%d}"
    iso = timestamp.isoformat()
    variants = (
        f"{timestamp}",
        f"{iso}-05:00",
        f" {timestamp}.250 ",
        day,
        f"{day} 25:00:00",
        iso[:16],
    )
    return rng.choices(
        (*variants, rng.choice(_BAD_TIMES)), weights=(30, 5, 2, 1, 1, 1, 1)
    )[0]


def readings(rng: random.Random) -> list[tuple]:
    """Generate day and night readings across month and year boundaries, with constant runs and spikes."""
    rows = []
    positions = [
        station[2:4] for station in STATIONS if station[1] != "Silent"
    ] + UNLISTED_POSITIONS
    start_dates = [
        "2013-12-30",
        "2014-02-27",
        "2014-10-04",
        "2015-04-30",
        "2015-08-01",
        "2015-12-30",
    ]
    for lat, lon in positions:
        for start_date in start_dates:
            timestamp = datetime.fromisoformat(start_date)
            uv = 8.0
            for _ in range(rng.randrange(40, 90)):
                timestamp += timedelta(
                    seconds=rng.choice((600, 1800, 1800, 3600, 3601, 10800, 20000))
                )
                if rng.random() < 0.55:
                    uv = rng.choice(
                        (0.0, 0.5, 2.0, 3.25, 6.0, 7.75, 8.0, 9.5, 11.0, 14.25)
                    )
                row = (
                    _random_timestamp_string(rng, timestamp),
                    _random_number_string(rng, lat),
                    _random_number_string(rng, lon),
                    _random_number_string(rng, uv),
                )
                rows += [row] * rng.choice((1, 1, 1, 2))
                if rng.random() < 0.05:
                    rows.append((*row[:3], _random_number_string(rng, uv + 1)))
    rng.shuffle(rows)
    return rows + [(None, None, None, None)] * 2


def _make_csv_lines(rng: random.Random, rows: list[tuple]) -> list[str]:
    def format_field(text: str | None) -> str:
        quoted = '"' + (text or "").replace('"', '""') + '"'
        return quoted if "," in (text or "") or rng.random() < 0.05 else text or ""

    lines = []
    for row in rows:
        line = ",".join(map(format_field, row))
        malformed_lines = (
            "",
            "  ",
            line + ",",
            line + ",x,y",
            ",".join(map(format_field, row[:2])),
            "a;b;c;d",
        )
        lines.append(line if rng.random() < 0.9 else rng.choice(malformed_lines))
    return lines


def reading_lines(rng: random.Random, archive_rows: list[tuple]) -> list[tuple]:
    """Generate the CSV lines of delivered files.

    Covers tied delivery times, arbitrary starting line numbers, malformed headers and a
    header-only file.
    """
    rows = []
    for file_id, header in enumerate(
        ("ts,lat,lon,uv", "", "2014-01-01,1,1,1", "only a header")
    ):
        sample_size = 0 if file_id == 3 else 400
        delivered_rows = [
            (*row[:3], _random_number_string(rng, 5.5))
            for row in rng.sample(archive_rows, sample_size)
        ]
        delivered_rows += rng.sample(readings(rng), sample_size // 2)
        lines = [
            header,
            *_make_csv_lines(rng, delivered_rows),
            *([header] if sample_size else []),
        ]
        delivered_at = parse_utc("2018-01-02") - timedelta(days=file_id // 2)
        rows += [
            (file_id, 3 * file_id + 2 * i, delivered_at, line)
            for i, line in enumerate(lines)
        ]
    rng.shuffle(rows)
    return rows


def statistics(rng: random.Random, areas: tuple) -> list[tuple]:
    rows = []
    for area in areas:
        for data_type in ("Incidence", "Mortality", "mortality", None):
            for cancer_group in ("Melanoma of the skin", 'Mouth, nose and "throat"'):
                for year in range(2012, 2019):
                    males = rng.randrange(4)
                    females = rng.randrange(4)
                    counts = {
                        "Males": males,
                        "Females": females,
                        "Persons": males + females,
                    }
                    for sex, count in counts.items():
                        year_variants = (
                            f"{year}",
                            f" {year}",
                            f"{year}.0",
                            f"{year}–15",
                            None,
                        )
                        raw_year = rng.choices(year_variants, (20, 1, 1, 1, 1))[0]
                        for _ in range(rng.choice((0, 1, 1, 1, 1, 1, 2))):
                            raw_count = _random_number_string(
                                rng, float(count + (rng.random() < 0.1))
                            )
                            raw_rate = _random_number_string(rng, rng.randrange(80) / 4)
                            rows.append(
                                (
                                    data_type,
                                    cancer_group,
                                    raw_year,
                                    sex,
                                    area,
                                    raw_count,
                                    raw_rate,
                                    "C43",
                                )
                            )
    return rows


def messages(rng: random.Random) -> list[tuple]:
    """Generate two days of messages whose timestamps and averages often hit boundary values."""
    rows = []
    for city in ("Alpha", "ALPHA", "Zürich", "Two Words", "Eta", "Theta", "Iota"):
        event_time = parse_utc("2024-06-21T22:40:00")
        uv = "0"
        for _ in range(260):
            event_time += timedelta(
                seconds=rng.choice((0, 5, 5, 7, 21, 60, 300, 300.001, 900))
            )
            if rng.random() < 0.3:
                uv = rng.choice(
                    (
                        "0",
                        "1.5",
                        "2",
                        "2.5",
                        "4.0",
                        "5",
                        "7e0",
                        "9",
                        "-1",
                        "None",
                        "nan",
                    )
                )
            iso = f"{event_time:%Y-%m-%dT%H:%M:%S.%f}"[:-3]
            keys = (f"{iso}Z", f"{iso[:19]}Z", f"{iso[:16]}Z", iso, "2024-02-30T10:00Z")
            keys = (*(k.encode() for k in keys), None, b"\xff")
            key = rng.choices(keys, (30, 2, 1, 1, 1, 1, 1))[0]
            text = f"{uv} {rng.choice((iso[:16] + 'Z', 'None'))} {rng.choice('457x')} {city}"
            text_variants = (
                text,
                "\t" + text.replace(" ", " \x0b") + "\r\n",
                text + " more",
                uv,
                "",
                " ",
            )
            bodies = (
                *(t.encode() for t in text_variants),
                None,
                text.encode() + b"\xe9",
            )
            body = rng.choices(bodies, (30, 2, 2, 1, 1, 1, 1, 1))[0]
            for _ in range(rng.choice((1, 1, 1, 2))):
                delay = timedelta(
                    seconds=rng.choice((0.2, 1, 42, 50, 63, 64, 7200, -7200))
                )
                rows.append(
                    (len(rows) % 3, len(rows) // 3, event_time + delay, key, body)
                )
    rng.shuffle(rows)
    return rows


def responses(rng: random.Random) -> list[tuple]:
    rows = []
    for response_id in range(400):
        result = {
            "uv": rng.choice((0, 2, 3.5, 7.25, None, "3.5", True, [1], {"uv": 1})),
            "uv_max_time": rng.choice(
                ("2024-06-23T11:02:10.125Z", "2024-06-23T11:02Z", "soon", "", 5)
            ),
            "uv_max": rng.choice((7, 8.5, None, "n/a")),
            "nested": {"uv": 99},
        }
        result.pop(rng.choice((*result, "other")), None)
        valid_json = json.dumps({"result": result}, indent=rng.choice((None, 2)))
        malformed_bodies = (
            None,
            "",
            " ",
            valid_json[:-1],
            valid_json + "x",
            valid_json + valid_json,
            "<html>",
            "{'result': {}}",
            "[]",
            "7",
        )
        schema_mismatches = (
            '{"result": null}',
            '{"result": [1]}',
            '{"Result": {"uv": 1}}',
            '{"result": {}}',
        )
        body = (
            valid_json
            if rng.random() < 0.7
            else rng.choice(malformed_bodies + schema_mismatches)
        )
        timestamp = parse_utc("2024-06-23T23:00") + timedelta(
            microseconds=rng.randrange(10**10)
        )
        city = rng.choice(("Alpha", "Two Words", "Zürich", ""))
        rows.append(
            (response_id, city, timestamp, rng.choice((200, 200, 200, 503, None)), body)
        )
    return rows


def make_population_rows(rng: random.Random) -> list[tuple]:
    return [
        (
            district,
            year,
            sex,
            rng.choice((None, 0, *rng.sample(range(2000, 90_000), 6))),
        )
        for district in filter(None, DISTRICTS[1:])
        for year in range(2008, 2018)
        for sex in ("Males", "Females", "Persons")
        if rng.random() < 0.9
    ]


def write_odd_tables(folder: Path) -> str:
    rng = random.Random(20)
    archive_rows = readings(rng)
    release_lines = [
        "header",
        *_make_csv_lines(rng, statistics(rng, TERRITORIES[1:] + ("Tasmania",))),
    ]
    tables = {
        "uv_readings": archive_rows,
        "reading_lines": reading_lines(rng, archive_rows),
        "territory_sites": list(SITES),
        "stations": STATIONS,
        "cancer_stats": statistics(rng, TERRITORIES),
        "cancer_lines": list(enumerate(release_lines, start=5))[::-1],
        "district_stats": statistics(rng, DISTRICTS),
        "uv_messages": messages(rng),
        "api_responses": responses(rng),
        "cities": CITIES,
        "district_population": make_population_rows(rng),
    }
    # Write each table as a directory of two part files to mimic Spark's output layout.
    for name, rows in tables.items():
        for part in range(2):
            write_parquet(
                folder / f"{name}.parquet" / f"{part}.parquet",
                rows[part::2],
                TABLE_SCHEMAS[name],
            )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", [], schema)
    return str(folder)
