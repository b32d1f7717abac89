"""Builders for test rows, payloads, files and datasets. All data is synthetic, including the malformed records."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from slotcast.schema import LANDED_FILE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, RAW_TYPES
from slotcast.sources.dataset import SCHEMAS

EPOCH = datetime(1970, 1, 1)
SLOT = datetime(2026, 3, 10, 12)
LOADED = datetime(2026, 3, 9, 6)
NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
}


def hours(count: float) -> timedelta:
    return timedelta(hours=count)


def to_epoch_seconds(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(seconds=1)


def output_name(timestamp: datetime) -> str:
    return f"output_{timestamp:%Y%m%d_%H%M%S_%f}.csv"


def make_raw_row(slot: datetime = SLOT, loaded: datetime = LOADED, **overrides) -> dict:
    """Build a raw row from defaults that pass every check, then apply the overrides."""
    row = dict.fromkeys(RAW_COLUMNS)
    row.update(
        dt=to_epoch_seconds(slot),
        dt_txt=str(slot),
        visibility=9000,
        pop=0.25,
        clouds_all=40,
        sys_pod="d",
    )
    row.update(
        main_temp=50.5, main_feels_like=48.0, main_temp_min=-40.0, main_temp_max=130.0
    )
    row.update(
        main_pressure=1009,
        main_humidity=63,
        wind_speed=6.5,
        wind_deg=90,
        wind_gust=9.25,
    )
    row.update(
        city_id=1,
        city_name="Testholm",
        city_country="XA",
        city_population=1000,
        city_timezone=3600,
    )
    row.update(
        city_coord_lat=10.0,
        city_coord_lon=20.0,
        weather_id=810,
        weather_main="Clear",
        weather_icon="11d",
    )
    row.update(
        source_file_name=output_name(loaded), source_file_ts=loaded, ingested_at=loaded
    )
    return row | {"dag_run_id": f"run_{loaded:%m%d}"} | overrides


def to_arrow(rows: list[dict], schema: str) -> pa.Table:
    fields = [field.replace("`", "").split() for field in schema.split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    )


def make_df(spark, rows: list[dict], schema: str):
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def make_raw_df(spark, *rows: dict):
    return make_df(spark, list(rows), RAW_SCHEMA)


def make_csv_text(
    rows: list[dict], columns=RAW_COLUMNS, header=None, line_end: str = "\n"
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(header or columns)
    writer.writerows([row.get(column) for column in columns] for row in rows)
    return buffer.getvalue()


def make_landed_file(
    name: str, content: str, day: str = "2026-03-09", **overrides
) -> dict:
    return {
        "path": f"weather/flat/dt={day}/{name}",
        "etag": "a",
        "modified_at": LOADED,
        "content": content,
    } | overrides


def make_files_df(spark, *files: dict):
    return make_df(spark, list(files), LANDED_FILE_SCHEMA)


def entry(slot: datetime = SLOT, humidity=63, wind=6.5, **overrides) -> dict:
    return {
        "dt": to_epoch_seconds(slot),
        "dt_txt": str(slot),
        "main": {"temp": 50.5, "temp_min": 49, "temp_max": 52.25, "humidity": humidity},
        "weather": [
            {"id": 810, "main": "Clear", "description": "open sky", "icon": "11d"}
        ],
        "wind": {"speed": wind, "deg": 90},
        "sys": {"pod": "d"},
    } | overrides


def payload(*entries, **city) -> dict:
    default_city = {
        "id": 1,
        "name": "Testholm",
        "country": "XA",
        "population": 1000,
        "coord": {"lat": 10.5, "lon": 20},
    }
    return {"list": list(entries) or [entry()], "city": default_city | city}


def make_api_response(
    response_id: int,
    body,
    run_id: str = "run",
    location_id: int | None = None,
    **overrides,
) -> dict:
    return {
        "response_id": response_id,
        "dag_run_id": run_id,
        "location_id": response_id if location_id is None else location_id,
        "attempt": 1,
        "requested_at": LOADED,
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    } | overrides


def make_run_row(
    run_id: str,
    run_ts: datetime,
    run_type: str = "scheduled",
    landing_date: date | None = None,
) -> dict:
    return {
        "dag_run_id": run_id,
        "run_type": run_type,
        "run_ts": run_ts,
        "landing_date": landing_date or run_ts.date(),
    }


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write a Parquet dataset with the given rows and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "NA",
    "-999",
    'a "quoted", text',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "Łódź 雪",
    "\ttab",
]
_EDGE_CASE_TIMESTAMPS = [
    "2026-03-08 02:30:00",
    "2026-03-20 00:00:00",
    "2026-03-21 13:30:00.5",
    "2026-03-25 01:02:03.000004",
]
_EDGE_CASE_TIMESTAMPS += [
    "0001-01-03 00:00:00",
    "1582-10-10 00:00:00",
    "1969-12-31 23:59:59.5",
    "9999-12-20 00:00:00",
]
_EDGE_CASE_VALUES = {
    "bigint": [
        None,
        None,
        -999,
        -1,
        0,
        101,
        400,
        10**12,
        2**63 - 1,
        -(2**63),
        253_402_200_799,
        -62_135_496_800,
    ],
    "double": [
        None,
        None,
        NAN,
        INF,
        -INF,
        9.9e36,
        9e13,
        -999.0,
        1.005,
        -0.004,
        1.004,
        2.675,
        -0.0,
        5e-324,
        311.15,
    ],
    "string": [
        None,
        None,
        *EDGE_CASE_STRINGS,
        *_EDGE_CASE_TIMESTAMPS,
        "2026-02-30 09:00:00",
        "Rain ",
        "n",
        " ",
        "a/b",
    ],
    "timestamp_ntz": [None, None, *map(datetime.fromisoformat, _EDGE_CASE_TIMESTAMPS)],
}
# Two identical points, a chain of nearby points, both sides of the date line and of a pole, and two invalid points.
_COORDINATES = [
    (10, 20),
    (10, 20),
    (10.2, 20),
    (10.4, 20),
    (10.3, 20.3),
    (-5, 179.95),
    (-5, -179.95),
    (-5.1, 180),
]
_COORDINATES += [(89.95, 0), (89.95, 180), (90, 33), (91, 20), (None, 20)]


def make_edge_case_raw_rows(count: int, seed: int = 1) -> list[dict]:
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        city_id = rng.randrange(len(_COORDINATES))
        slot = datetime(
            2026, 3, rng.choice([8, 11, 12, 21]), 3 * rng.randrange(8)
        ) + hours(rng.random() < 0.05)
        loaded_at = datetime(2026, 3, slot.day - rng.randrange(4), 6) + hours(
            rng.choice([0, 0, 2, 2.0001])
        )
        row = make_raw_row(
            slot,
            loaded_at,
            city_id=city_id,
            city_country=f"X{city_id % 3}",
            city_population=100 * (loaded_at.day // 5 % 2),
        )
        row.update(zip(("city_coord_lat", "city_coord_lon"), _COORDINATES[city_id]))
        row.update(
            main_temp=rng.choice([31.99, 32, 55, 69.995, 85, -3.33]),
            main_humidity=rng.randrange(60, 64),
        )
        row.update(
            wind_speed=rng.choice([-1, 4.99, 5, 15, 25, 40]), pop=rng.randrange(11) / 10
        )
        row.update(
            rain_3h=rng.choice([None, 0, 0.4, 1.25]),
            snow_3h=rng.choice([None, None, 0.3]),
        )
        for column in rng.sample(RAW_COLUMNS, rng.choice([0, 0, 1, 2, 6])):
            row[column] = rng.choice(_EDGE_CASE_VALUES[RAW_TYPES[column]])
        rows += [row] * rng.choice([1, 1, 1, 2])
        if rng.random() < 0.05:
            rows.append(row | {"city_id": None, "city_name": None})
    return rows


def mutate_text(text: str, fragments: list[str], rng: random.Random) -> str:
    """Apply up to two random edits, biased toward the ends. Each inserts a fragment or replaces a character with it."""
    for _ in range(rng.randrange(3)):
        position = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
        text = (
            text[:position]
            + rng.choice(fragments)
            + text[position + rng.randrange(2) :]
        )
    return text


def make_edge_case_csv_files() -> list[dict]:
    rows = [
        make_raw_row(city_id=index, city_name=text)
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    valid_csv = make_csv_text(rows)
    reversed_columns = RAW_COLUMNS[::-1]
    numbers = [
        "10000.0",
        "1e4",
        " 7 ",
        "+5.",
        "48.5",
        "49.5",
        "11d",
        "NaN",
        "61,4",
        "1e999",
        "9223372036854775807",
    ]
    numbers += ["9223372036854775808", "1e-30", "0e5", ".5", " ", "-999.0"]
    timestamps = [
        "2026-03-09 06:00:00.5",
        "2026-03-09T06:00:00",
        "2026-02-30 06:00:00",
        "2026-03-09 24:00:00",
        "2026",
    ]
    contents = [
        valid_csv,
        "\ufeff\r\n" + make_csv_text(rows, line_end="\r\n") + "\r\n\n",
        valid_csv.rstrip("\n"),
        make_csv_text(
            rows, reversed_columns, [name.upper() for name in reversed_columns]
        ),
        make_csv_text(rows, (*RAW_COLUMNS, "extra"), (*RAW_COLUMNS, "Ünknown, really")),
        make_csv_text(rows, RAW_COLUMNS[:21]),
        make_csv_text(rows, ("dt", "pop", "city_id"), ("dt", "pop", "dt")),
        make_csv_text(rows, ("dt", "city_id"), ("dt", " city_id")),
        make_csv_text([]),
        "",
        "\n\n",
        valid_csv + "1,2\n",
        valid_csv + "," * 38 + "\n",
        valid_csv + '1,"never closed',
        'dt,city_name\n1,in"side\n',
        'dt,city_name\n1,"closed"early\n',
        'city_name\n""\n"NA"\n""""\n',
        *(make_csv_text([make_raw_row(visibility=text)]) for text in numbers),
        *(make_csv_text([make_raw_row(pop=text)]) for text in numbers),
        *(make_csv_text([make_raw_row(ingested_at=text)]) for text in timestamps),
    ]
    files = [
        make_landed_file(
            output_name(LOADED + hours(index)), content, f"2026-03-{1 + index % 28:02}"
        )
        for index, content in enumerate(contents)
    ]
    duplicate_name = "output_20260101_000000.csv"
    files += [
        make_landed_file(duplicate_name, text, f"2026-01-0{day}")
        for day, text in enumerate(["", make_csv_text([]), valid_csv, valid_csv], 1)
    ]
    files += [
        make_landed_file("output_20260102_000000.csv", valid_csv, day)
        for day in ("2026-13-01", "2026-03-01_old")
    ]
    return files + [
        make_landed_file(name, valid_csv, "2026-01-09")
        for name in ("output_x.csv", "Output_1.csv", "output_20260230_000000.csv")
    ]


def make_edge_case_response_bodies() -> list[str | None]:
    edge_case_entries = [
        entry(humidity="48.5", visibility="11d", pop=" 1e-1 "),
        entry(SLOT + hours(3), humidity=49.5, visibility=1e30, pop="NaN", weather=[]),
        entry(
            SLOT + hours(6),
            humidity=True,
            visibility=[1],
            weather={"id": 1},
            rain={"3h": 0.5, "1h": None},
        ),
        entry(
            SLOT + hours(9),
            main=7,
            weather=[{"main": "Rain", "extra": {"deep": 1}}, {"other": 2}],
            Pop=1,
        ),
        entry(
            SLOT + hours(12),
            weather=[None],
            air={"source": {"kind": "x"}, "none": {}},
            dt="1773144000",
        ),
        entry(dt_txt="tomorrow"),
        entry(dt_txt=None),
        None,
        7,
    ]
    valid_body = json.dumps(payload())
    return [
        valid_body,
        json.dumps(
            payload(
                *edge_case_entries,
                id=2,
                name=' "Łódź",\n雪\\ ',
                country="NA",
                population=-999,
                district={"a": 1},
            )
        ),
        json.dumps(payload(id="3"), indent=2),
        json.dumps(payload(id=4.0)),
        json.dumps({"list": [entry()], "city": {}}),
        json.dumps({"list": [], "city": {}}),
        json.dumps({"List": [entry()], "city": {"id": 5}}),
        json.dumps({"list": {"dt": 1}, "city": {}}),
        json.dumps({"list": [entry()], "city": None}),
        json.dumps([payload(), None, 5, [1], "text", True, payload()]),
        *(
            valid_body[:-1],
            valid_body + " trailing",
            valid_body + valid_body,
            valid_body + "]",
            valid_body + ",1]",
        ),
        *(
            None,
            "",
            " ",
            "null",
            "false",
            "0",
            '""',
            "[ ]",
            "{}",
            '"text"',
            "12",
            "<html>",
            "{'a': 1}",
        ),
    ]


def write_edge_case_dataset(data_dir: Path) -> str:
    raw_rows = make_edge_case_raw_rows(1200)
    files = make_edge_case_csv_files()
    bodies = make_edge_case_response_bodies()
    responses = [
        make_api_response(
            n, body, "usable" if n < 5 else "malformed" if n < 10 else "failing"
        )
        for n, body in enumerate(bodies)
    ]
    responses += [
        make_api_response(100, None, "retried", 1, http_status=None),
        make_api_response(101, payload(), "retried", 1, http_status=503, attempt=2),
        make_api_response(
            103, payload(entry(humidity=1), entry(humidity=2)), "retried", 1, attempt=3
        ),
        make_api_response(102, payload(), "retried", 1, attempt=3),
        make_api_response(104, payload(), "unlisted", http_status=302),
    ]
    start_offsets = {
        "usable": 2.5,
        "malformed": 30,
        "failing": 54,
        "retried": 78.000001,
        "unanswered": 80,
    }
    runs = [
        make_run_row(
            run_id, datetime(2026, 3, 8) + hours(offset), "manual", date(2026, 3, 7)
        )
        for run_id, offset in start_offsets.items()
    ]
    runs += [
        make_run_row(f"run_03{day:02}", datetime(2026, 3, day, 6))
        for day in (4, 5, 7, 9, 11, 12, 21)
    ]
    loads = [
        {
            "path": f"x/{row['source_file_name']}",
            "etag": "a",
            "modified_at": LOADED,
            "loaded_at": LOADED + hours(n * 7),
        }
        for n, row in enumerate(raw_rows[:30])
    ]
    loads += [
        file | {"etag": "ab"[n % 3 == 0], "loaded_at": LOADED + hours(n / 4 - 0.25)}
        for n, file in enumerate(files[:9])
    ]
    for index, load in enumerate(loads):
        load.update(
            status=["LOADED", "LOADED", "LOADED", "LOAD_FAILED", "loaded"][index % 5],
            errors_seen=index % 2,
        )
        load.update(
            dag_run_id=[None, "usable", "other"][index % 3],
            rows_parsed=10,
            rows_loaded=[10, None][index % 7 == 0],
        )
    json_names = [
        f"{n}_20260308_023000_00000{n % 10}.json" for n in range(len(bodies))
    ] + ["1_20260308_023000_000001_copy.json"]
    return write_dataset(
        data_dir,
        raw_forecasts=raw_rows,
        csv_files=files,
        api_responses=responses,
        extract_runs=runs,
        load_history=loads + loads[:3],
        locations=[{"location_id": 1, "place": " testholm,xa"}],
        json_files=[
            {
                "path": f"weather/raw/dt=2026-03-07/{name}",
                "modified_at": LOADED,
                "content": body or "",
            }
            for name, body in zip(json_names, [*bodies, bodies[0]], strict=True)
        ],
    )
