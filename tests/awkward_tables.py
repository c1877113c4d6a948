"""Small synthetic input tables with as many edge cases and malformed values as their schemas allow."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from regionrisk.schema import FEATURES, MEASURES, SOURCE_HEADERS
from tests.helpers import utc_datetime, table

STATES = [
    *(
        None,
        "",
        " ",
        "\xa0",
        "GOA",
        "goa\t",
        "\u3000Goa",
        "Goa|X",
        "BIHAR",
        "ANDHRA PRADESH",
        "Andhra   Pradesh",
    ),
    *(
        "ANDHRA     PRADESH",
        "A&N ISLANDS",
        "DADRA & NAGAR HAVELI",
        "odisha",
        "öuter-reef's 2nd zone",
        "गोवा a",
        "&",
    ),
]
REGISTERED = ["Goa", "Bihar", "Andhra Pradesh", "Telangana", "Assam"]
DISTRICTS = [
    *(
        None,
        "",
        " ",
        ".",
        "-",
        "NA",
        "null",
        "TOTAL",
        "zz Total",
        "Totalpur",
        "North",
        "NORTH ",
        "north.",
        "X|North",
    ),
    *(
        "NORTHS",
        "NORTHA",
        "NORT",
        "ÑORTH",
        "NORTH\U0001f600",
        "NORTH\uffee",
        "A RLY.",
        "B G.R.P.",
        "Cawnpore",
    ),
    *(
        'say "x", y',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf\r",
        "#hash",
        "'",
        '"',
        "उत्तर गोवा",
        "उत्तर गोव",
    ),
    *(
        "long " * 300,
        "long " * 150 + "lung " + "long " * 149,
        "L" * 64,
        "L" * 65,
        "L" * 63 + "M",
    ),
]
CRIME_TYPES = [
    None,
    "",
    " ",
    "THEFT",
    " theft\xa0",
    "Auto Theft",
    "AUTO  THEFT",
    "BURGLARY",
    "OTHER THEFT",
    "RIOTS",
]
YEARS = [None, 201, 2103, *range(2001, 2014), *range(2001, 2008)]
COUNTS = [None, 0, 0, 0, 1, 1, 2, -3, 7, 40, 900, 4000, -5000, 8001]
LEVELS = [None, "", "high risk", "High Risk", "Medium Risk", "Low Risk", "Low Risk"]
CELLS = [
    "",
    "NA",
    '"NA"',
    '""',
    "7",
    " -3 ",
    "12.0",
    "7.5",
    '"1,024"',
    '"8"',
    "1234567890",
    "٣",
    "+1",
    "-0",
    "007",
]


def write_edge_case_tables(
    spark: SparkSession, output_dir: Path, num_rows: int
) -> Path:
    """Write all input tables. The crime tables get about `num_rows` rows, and other variable-size tables scale with it."""
    rng = random.Random(7)
    choice = rng.choice

    def random_timestamp():
        return utc_datetime(2012, 6, 30) + timedelta(
            hours=choice([0, 24, 24, 168, 169, 4440, 9000])
        )

    def random_keys():
        return {"state": choice(STATES), "district": choice(DISTRICTS)}

    def shuffle_with_duplicates(records):
        return rng.sample(records, len(records)) + records[::9] + records[:1] * 30

    wide_records = [
        {
            "row_id": n,
            "sheet_id": n // 12,
            **random_keys(),
            "year": choice(YEARS),
            "received_at": random_timestamp(),
        }
        | {measure: choice(COUNTS) for measure in MEASURES}
        for n in range(num_rows)
    ]
    long_records = [
        {
            "entry_id": n,
            **random_keys(),
            "year": choice(YEARS),
            "crime_type": choice(CRIME_TYPES),
            "crime_count": choice(COUNTS),
        }
        | {
            "reported_at": choice(
                [
                    None,
                    utc_datetime(1969, 12, 31, 23),
                    random_timestamp(),
                    random_timestamp(),
                ]
            ),
            "received_at": random_timestamp(),
        }
        for n in range(num_rows)
    ]
    request_records = [
        {"request_id": n, "requested_at": random_timestamp(), **random_keys()}
        for n in range(num_rows // 5)
    ]
    risk_records = [
        {
            "entry_no": num_rows - n,
            "risk_key": (choice(STATES) or "")
            + choice("||||:")
            + (choice(DISTRICTS) or ""),
        }
        | {"risk_level": choice(LEVELS), "cluster_id": choice([None, 0, 1])}
        for n in range(num_rows // 5)
    ]
    centroids = {
        7: (0.5, 0, 0.5, 0.5, 0.5),
        3: (-1, 0, -1, -1, -1),
        5: (3, 1, 3, 3, 3),
        9: (-1, 0, -1, -1, -1),
    }
    records_by_table = {
        "crimes_wide": shuffle_with_duplicates(wide_records),
        "crimes_long": shuffle_with_duplicates(long_records),
        "csv_lines": [
            line
            for file_id in range(num_rows // 20)
            for line in _generate_csv_rows(rng, file_id)
        ],
        "published_risks": risk_records,
        "profile_requests": shuffle_with_duplicates(request_records),
        "model_scaler": [
            {"feature": f, "mean": 900.0, "std": 0.0 if f == "hurt" else 2e3}
            for f in sorted(FEATURES)
        ],
        "model_centres": [
            {"cluster_id": key, **dict(zip(FEATURES, centroid))}
            for key, centroid in centroids.items()
        ],
        "state_registry": [
            {"state": state, "lat": 0.0, "lon": 0.0} for state in REGISTERED
        ],
        "map_regions": [
            {"region_id": n, "region_name": name, "outline": "{}"}
            for n, name in enumerate(
                [None, "Goa", "Goa", "GOA", "Telangana", "Assam", "Orissa"]
            )
        ],
        "sql_requests": [],
    }
    for name, records in records_by_table.items():
        pq.write_table(
            table(spark, name, records).toArrow(), output_dir / f"{name}.parquet"
        )
    return output_dir


def _generate_csv_rows(rng: random.Random, file_id: int) -> list[dict]:
    def maybe_quote(text):
        text = text or ""
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('",') or rng.random() < 0.2
            else text
        )

    def random_cell(header):
        text_values = {
            "STATE/UT": STATES,
            "DISTRICT": DISTRICTS,
            "crime_type": CRIME_TYPES,
        }.get(header)
        return (
            maybe_quote(rng.choice(text_values)) if text_values else rng.choice(CELLS)
        )

    long_headers = ["STATE/UT", "DISTRICT", "YEAR", "crime_type", "crime_count"]
    base_headers = rng.choice([list(SOURCE_HEADERS.values()), long_headers])
    candidate_headers = [*base_headers, "REMARKS", "DISTRICT", "THEFT"]
    headers = rng.sample(
        candidate_headers, len(candidate_headers) - rng.choice([0, 0, 1, 2])
    )
    header_line = ",".join(map(maybe_quote, headers))
    lines = [
        rng.choice(
            [header_line] * 6 + ["\ufeff" + header_line, header_line + ',"', None, ""]
        )
    ]
    for _ in range(rng.randrange(20)):
        line = ",".join(map(random_cell, headers))
        malformed_lines = [
            None,
            "",
            " ",
            ",".join(map(maybe_quote, headers)),
            line + ",",
            line[: len(line) // 2],
            line + '"',
            '"a"b',
        ]
        lines.append(line if rng.random() < 0.7 else rng.choice(malformed_lines))
    first_line_no = rng.choice([1] * 15 + [2])
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, first_line_no)
    ]
