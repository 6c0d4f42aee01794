"""Small test tables covering many edge cases. All rows and malformed values are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta

from rainlane import schemas

BOM = "\N{BYTE ORDER MARK}"
TIME_TEXTS = [
    "2024-03-10 02:30",
    "2024-03-10T02:30Z",
    "2024-11-03 01:30:15",
    "2024-3-9 7:05",
    "2024-12-31 23:30-01:00",
    "2024-01-01T00:10:05+05:30",
    "2024-03-09 17:05 UTC",
    "2024-03-09",
    " 2024-03-09  17:05\t",
    "\xa02024-03-09 17:05",
    "2024-00-00 99:99",
    "2024-05-00 99:61",
    "03/04/2024 08AM",
    "3/4/2024 12am",
    "13/4/2024 12PM",
    "4/13/2024 11pm",
    "09/03/2024 17:05",
    "31/02/2024 07AM",
    "17/05/2024 15PM",
    "1/1/2024 0AM",
    "13/13/2024 1:00",
    "09/03/2024",
    "2023-02-29 10:00",
    "2024-02-29 10:00",
    "2024-06-11 24:30",
    "2024-06-11 10:00:60",
    "1677-12-31 23:59",
    "1678-01-01 00:00",
    "2261-12-31 23:59",
    "2262-01-01 00:00",
    "2024-06-11 10:00+18:00",
    "2024-06-11 10:00+18:01",
    "2024-06-11t10:00",
    "２024-06-11 10:00",
    "0000-00-00 00:00",
    "--/--/----",
    "a-b-c d e",
    "pending",
    "N/A",
    "",
    " ",
    None,
]
NUMBER_TEXTS = [
    "48.3",
    "+38",
    " 27 ",
    "\xa05\t",
    "31.",
    ".5",
    "007",
    "4.2e1",
    "-5",
    "0",
    "255",
    "65535",
    "-9999",
    "1e300",
    "12d",
    "1,250",
    "1_000",
    "0x1F",
    "inf",
    "NaN",
    "1e999",
    "-1e999",
    "４２",
    ".",
    "1e",
    "+",
    "many",
    "N/A",
    "",
    " ",
    None,
]
CITIES = ["Aby", "Aby", "Aby", "aby", 'Ürd, "Old"', "", None]
RAW_CITIES = [*CITIES, " Aby\xa0", "N/A", " N/A ", " "]
AREAS = ["North", "North", "South", "south ", "霧丘区", 'a,b "c"\\', "N/A", "", None]
LEVELS = [
    "Low",
    "LOW",
    "med",
    "Medium",
    "High",
    " high\t",
    "\xa0SEVERE",
    "hi",
    "Unknown",
    "",
    None,
]
ROADS = [
    "Dry",
    "Snowy",
    "wET-icy",
    "2nd lane wet",
    " dry",
    "érodé",
    "o'neill",
    "None",
    "",
    None,
]
CONDITIONS = ["Clear", "Snow", "Rain", " Rain ", "SNOW", "", None]
SEASONS = ["Winter", " summer", "", None]
ANCHORS = [
    datetime(2023, 1, 31, 23),
    datetime(2023, 3, 12, 2),
    datetime(2023, 6, 24, 18),
    datetime(2023, 11, 5, 1),
    datetime(2023, 12, 31, 23),
]
OFFSET_SECONDS = [
    0,
    1,
    1799,
    1800,
    1800,
    1800.000001,
    3600,
    5400,
    7200,
    7200.5,
    10800,
    14400,
    -1800,
]
SPECIAL_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, 0.0]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all standard tables, honoring only their ID and timestamp null/unique constraints."""
    rng = random.Random(seed)
    categorical_values = {
        "city": CITIES,
        "area": [*AREAS, "two\r\nlines"],
        "congestion_level": LEVELS,
        "road_condition": ROADS,
        "season": SEASONS,
        "weather_condition": CONDITIONS,
    }

    def generate_measure() -> float | None:
        if rng.random() < 0.15:
            return rng.choice(SPECIAL_NUMBERS)
        return rng.choice(
            [rng.randint(-2, 9), round(rng.gauss(40, 15), 1), rng.expovariate(0.02)]
        )

    def generate_typed_rows(schema, n_rows: int) -> list[dict]:
        def generate_value(name: str) -> object:
            if name in categorical_values:
                return rng.choice(categorical_values[name])
            if name.endswith("_id"):
                return rng.choice([None, *range(1, 40)])
            if name in ("date_time", "received_at"):
                return rng.choice(ANCHORS) + timedelta(
                    seconds=rng.choice(OFFSET_SECONDS)
                )
            return generate_measure()

        return [
            {name: generate_value(name) for name in schema.names} for _ in range(n_rows)
        ]

    def generate_raw_rows(schema, n_rows: int) -> list[dict]:
        raw_values = {
            **categorical_values,
            "area": AREAS,
            "city": RAW_CITIES,
            "date_time": TIME_TEXTS,
        }
        numeric_strings = NUMBER_TEXTS + ["1", "1.0", "2"] * 15
        choices = {name: raw_values.get(name, numeric_strings) for name in schema.names}
        return [
            {name: rng.choice(choices[name]) for name in choices} for _ in range(n_rows)
        ]

    def assign_ids(rows: list[dict], id_col: str) -> list[dict]:
        return [{**row, id_col: 100 + index} for index, row in enumerate(rows)]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows + rows[:20] + rows[:5] * 3, len(rows) + 35)

    def generate_upload(kind: str | None) -> dict:
        schema = (
            schemas.TRAFFIC_RAW if kind == "traffic" else schemas.WEATHER_RAW_STRINGS
        )
        header = rng.sample(
            [*schema.names, "year", "checked"], rng.choice([2, 9, len(schema) + 2])
        )
        extra_columns = {
            "year": [" 2025", "+7", "N/A"],
            "checked": ["True", " FALSE", ""],
        }
        buffer = io.StringIO()
        buffer.write(rng.choice(["", "", BOM, BOM + "\r\n\n"]))
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerow(rng.choice(["{}", " {}\t"]).format(name) for name in header)
        for row in generate_raw_rows(schema, rng.choice([0, 1, 1, 6])):
            fields = [
                rng.choice(extra_columns[c]) if c in extra_columns else row[c]
                for c in header
            ]
            writer.writerow(
                rng.choice([fields, fields, fields, fields[:-1], [*fields, ""], []])
            )
        content = buffer.getvalue()
        return {"kind": kind, "content": rng.choice([content, content.rstrip("\r\n")])}

    uploads = [
        generate_upload(rng.choice(["traffic", "weather", "weather", None]))
        for _ in range(60)
    ]
    uploads += [
        {"kind": "weather", "content": text} for text in (None, "", BOM, "\n \r\n")
    ]
    upload_metadata = {"uploaded_at": ANCHORS[0], "file_name": "feed.csv"}
    return {
        "traffic_raw": add_duplicates(generate_raw_rows(schemas.TRAFFIC_RAW, 400))
        + [{"city": "Silent"}],
        "weather_raw": assign_ids(
            add_duplicates(generate_raw_rows(schemas.WEATHER_RAW, 600)), "weather_id"
        ),
        "traffic_silver": add_duplicates(
            generate_typed_rows(schemas.TRAFFIC_SILVER, 200)
        ),
        "weather_silver": assign_ids(
            add_duplicates(generate_typed_rows(schemas.WEATHER_SILVER, 100)),
            "weather_id",
        ),
        "traffic_updates": add_duplicates(
            assign_ids(generate_typed_rows(schemas.TRAFFIC_UPDATES, 40), "delivery_id")
        ),
        "merged_readings": add_duplicates(
            generate_typed_rows(schemas.MERGED_READINGS, 400)
        )
        + [{"city": "Silent", "date_time": ANCHORS[0]}],
        "csv_uploads": assign_ids(
            [{**upload_metadata, **row} for row in uploads], "upload_id"
        ),
    }
