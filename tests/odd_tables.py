"""Small input tables covering boundary values. All data, including the corrupt lines, is synthetic."""

import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa

from tests.support import (
    DAY,
    FEED_SCHEMA,
    CSV_HEADER,
    HOUR,
    POSITIONS_SCHEMA,
    REQUESTS_SCHEMA,
    make_arrival_time,
    make_delivery,
    make_report,
    write_parquet,
)

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
FIRST_SECOND = -62_135_596_800.0
LAST_SECOND = 253_402_300_799.0
EDGE_CASE_VALUES = {
    "mmsi": [None, 0, -5, 2**53 + 1],
    "timestamp": [
        *NON_FINITE_VALUES,
        0.0,
        -1.0,
        -0.5,
        2_400_000_000.25,
        FIRST_SECOND,
        FIRST_SECOND - 1,
        LAST_SECOND,
        1e18,
    ],
    "distance_from_shore": [*NON_FINITE_VALUES, -1.0, 0.0],
    "distance_from_port": [*NON_FINITE_VALUES, -1.0, -0.0, 3000.0, 10_000.0],
    "speed": [*NON_FINITE_VALUES, -1.0, 102.3, 0.0, 1e12],
    "course": [*NON_FINITE_VALUES, 360.0, 511.0, 359.0, 1.0],
    "lat": [*NON_FINITE_VALUES, 91.0, 90.0, -90.0, -0.0, -0.5, 1e20],
    "lon": [*NON_FINITE_VALUES, 181.0, 180.0, -180.0, -0.0, 0.0],
    "is_fishing": [*NON_FINITE_VALUES, 2.0, -0.5, -1.0, 0.5],
    "source": [
        None,
        "",
        " panel",
        "Panel",
        "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
        "cafe\N{COMBINING ACUTE ACCENT}",
    ],
    "gear": ["unknown", "Trawlers", "", "fixed_gear"],
}
# Vessels are clustered where the equator meets the prime meridian, at the antimeridian and at the North Pole.
EDGE_CASE_LOCATIONS = [(0.0, 0.0), (-17.0, 180.0), (89.997, 45.0)]
# Report offsets in hours for a vessel that is stationary offshore. Another vessel circles the globe in a day.
STATIONARY_OFFSETS = [0, 2, 9, 10, 17, 23, 29]

VALID_CSV_LINE = "7,1710028800,1,2,3,4,5,6,0"
EDGE_CASE_FIELDS = [
    *[
        "",
        "NaN",
        "nan",
        "-NaN",
        "Infinity",
        "1e999",
        "1e-999",
        " 1",
        "1 ",
        "1d",
        "0x10",
        "1_0",
        "+.5",
        "5.",
        ".",
        "-",
    ],
    *[
        "1e",
        "1E+2",
        "12.0",
        "12.5",
        "-3",
        "9007199254740991",
        "9007199254740992",
        "1234567890123456789",
    ],
    *[
        '"12"',
        '""',
        '"1,5"',
        '1"',
        '"1',
        '"1"2',
        '"1""2"',
        "\N{ARABIC-INDIC DIGIT THREE}",
        "1\r",
        "\t",
    ],
]
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def make_edge_case_uploads() -> dict[str, list[str]]:
    def replace_field(index: int, text: str) -> str:
        fields = VALID_CSV_LINE.split(",")
        return ",".join([*fields[:index], text, *fields[index + 1 :]])

    sources = [
        "",
        "NaN",
        " padded ",
        '"a, ""b"""',
        '""',
        'stray"quote',
        '"' + 'x""' * 20_000 + '"',
        "a,b",
    ]
    blank_lines = [BOM, "  ", "\r"]
    return {
        "raw/a/values.csv": [
            CSV_HEADER,
            *[
                replace_field(index, text)
                for index in (0, 1, 8)
                for text in EDGE_CASE_FIELDS
            ],
        ],
        "raw/a/sources.csv": [
            f"{BOM}{CSV_HEADER},source\r",
            *[f"{VALID_CSV_LINE},{text}\r" for text in sources],
            VALID_CSV_LINE,
        ],
        "raw/a/late header.csv": [
            *blank_lines,
            CSV_HEADER,
            VALID_CSV_LINE,
            CSV_HEADER,
            CSV_HEADER,
            BOM + CSV_HEADER,
            "\r\r",
            VALID_CSV_LINE,
        ],
        "raw/b+c%20/header_only.csv": [CSV_HEADER],
        "raw/b+c%20/blank.csv": ["", "   "],
        "raw/d/swapped.csv": [CSV_HEADER.replace("lat,lon", "lon,lat"), VALID_CSV_LINE],
        "raw/d/extra.csv": [f"{CSV_HEADER},source,receiver", f"{VALID_CSV_LINE},a,"],
        "raw/d/semicolons.csv": [
            f"source,{CSV_HEADER}".replace(",", ";"),
            *[f"{text};7;0;;;;;;;" for text in sources],
        ],
        "raw/d/named_twice.csv": [f"{CSV_HEADER},lat", f"{VALID_CSV_LINE},1"],
        "raw/d/no_header.csv": [VALID_CSV_LINE, VALID_CSV_LINE, replace_field(4, "x")],
        "raw/d/two_marks.csv": [BOM + BOM + CSV_HEADER, VALID_CSV_LINE],
        "raw/d/_quoted=header:.csv": ['"a,b", c,,"d""e"', "1,2,3,4", '1,2",3,4'],
        "raw/d/stray_header.csv": ['a"b,c', "1,2"],
    }


def make_edge_case_exports() -> list[tuple[str | None, str | None]]:
    template = '{"aggregated_columns": %s}'
    manifests = [
        *[
            None,
            "",
            "null",
            "[]",
            "{}",
            '{"AGGREGATED_COLUMNS": ["a"]}',
            "{'aggregated_columns': ['a']}",
        ],
        *[
            template % names
            for names in (
                "[]",
                '["a", 1]',
                '["a", null]',
                '"a"',
                '[["a"]]',
                '["mmsi"]',
                '["1", ""]',
            )
        ],
        *[
            template % '["a", "a", " mmsi", "MMSI"]',
            template % '["a"]' + " junk",
            template % '["a"]' + "]",
        ],
        *["[" + template % '["a"]' + "]", (template % '["a"]')[:-1]],
    ]
    headers = [None, "", ",", "mmsi,date_float_ts", 'mmsi,"a, b","mmsi","c""d"']
    return [(manifest, header) for manifest in manifests for header in headers]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)

    def generate_report_values(first_day: int, num_days: int) -> dict:
        mmsi = rng.choice([1] * 8 + list(range(2, 17)))
        lat, lon = EDGE_CASE_LOCATIONS[mmsi % len(EDGE_CASE_LOCATIONS)]
        lon = (lon + rng.gauss(0, 60 if lat > 80 else 0.004) + 180) % 360 - 180
        offset = rng.choice([0, 0.25, 600, 1200, 3599.5, 3600])
        values = {
            "mmsi": mmsi,
            "at": first_day * DAY + rng.randrange(num_days * 4) * 6 * HOUR + offset,
            "lat": min(90.0, lat + rng.gauss(0, 0.004)),
            "lon": lon,
            "speed": rng.uniform(0, 12),
            "course": rng.choice([0.0, 180.0, rng.uniform(0, 360)]),
            "distance_from_port": rng.choice([500.0, 3000.5, 50_000.0, 80_000.0]),
            "is_fishing": rng.choice([-1.0, 0.0, 1.0, 1.0]),
        }
        return values | {
            name: rng.choice(edge_cases)
            for name, edge_cases in EDGE_CASE_VALUES.items()
            if rng.random() < 0.06
        }

    archived = [generate_report_values(-16, 16) for _ in range(1500)]
    archived += rng.choices(archived, k=150)
    archived += [
        {"mmsi": 17, "at": -DAY + hour * HOUR, "speed": 0.5, "distance_from_shore": 5e4}
        for hour in STATIONARY_OFFSETS
    ]
    archived += [
        {"mmsi": 18, "at": -DAY + step, "lon": step * 0.75 - 180} for step in range(480)
    ]
    write_parquet(
        output_dir / "ais_positions.parquet",
        [make_report(**values) for values in archived],
        POSITIONS_SCHEMA,
    )

    live = [generate_report_values(0, 8) for _ in range(500)]
    live += rng.choices(live, k=80) + rng.choices(archived, k=60)
    delays = [0, 0, 60, 60.5, 7200, 7200.001, -0.001, DAY, 7 * DAY, 8 * DAY]
    delivery_ids = rng.sample(range(10_000), len(live))
    deliveries = [
        make_delivery(delivery_id, delay=rng.choice(delays), **values)
        for delivery_id, values in zip(delivery_ids, live)
    ]
    write_parquet(output_dir / "ais_feed.parquet", deliveries, FEED_SCHEMA)

    lines = [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, file_lines in make_edge_case_uploads().items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    write_parquet(output_dir / "ais_csv_lines.parquet", rng.sample(lines, len(lines)))

    reviews = [
        {
            "review_id": review_id,
            "mmsi": rng.randrange(20),
            "track_day": date(2024, 3, 10) - timedelta(rng.randrange(18)),
            "is_anomaly": rng.choice([0, 0, 0, 1, None]),
        }
        for review_id in range(300)
    ]
    fields = [
        ("review_id", pa.int64()),
        ("mmsi", pa.int64()),
        ("track_day", pa.date32()),
        ("is_anomaly", pa.int32()),
    ]
    write_parquet(output_dir / "day_reviews.parquet", reviews, pa.schema(fields))

    payloads = [None, "", ",".join(["1"] * 18), "," * 17 + "\r\n\n", "1,2,3"]
    requests = [
        {"request_id": n, "received_at": make_arrival_time(n), "payload": text}
        for n, text in enumerate(payloads)
    ]
    write_parquet(output_dir / "score_requests.parquet", requests * 2, REQUESTS_SCHEMA)

    exports = [
        {"folder": f"export-{index}", "manifest_text": manifest, "csv_header": header}
        for index, (manifest, header) in enumerate(make_edge_case_exports())
    ]
    write_parquet(output_dir / "export_folders.parquet", exports)
