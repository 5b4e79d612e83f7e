"""Small synthetic tables of edge-case rows. All names and numbers are fictitious test data.

Values are sampled from short lists so that ties, duplicates and boundary cases are common.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedrecon.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

HOT_KEY = "900000007"
VALID_KEYS = [f"9000{number:05d}" for number in range(0, 700, 7)]
EDGE_CASE_KEYS = [
    *(
        None,
        "",
        " ",
        "0",
        "1234",
        "000001234",
        "999999999",
        "9000000071",
        "900-00-0007",
    ),
    *(" 900000014", "900000021 ", "900000070", "090000007", "90000000é", "#1", "9,00"),
]
LAST_NAMES = [
    *(
        "Alder",
        "ALDER ",
        "Aldr",
        "Aldér",
        "Walder",
        "Birch",
        "Brich",
        "Birchs",
        "A",
        "Łuk😀",
    ),
    *("Łuk", 'O"Hare', "Elm, Jr", "back\\slash", '"', "", "  ", None),
]
FIRST_NAMES = ["Ann", " ann", "An", "Anne", "RAnn", "Bo", "B", "Øy", "", None]
BIRTH_DATES = [
    "1/2/1940",
    "19400102",
    "1940-01-02 10:00:00",
    "1941-03-04",
    "1/1/1900",
    "?",
    None,
]
DEATH_DATES = [
    *(
        "5/1/2021",
        "05/01/2021",
        "20210502",
        " 2021-05-03 ",
        "2021-05-03T17:30:00",
        "12/20/2020",
    ),
    *(
        "2020-06-15",
        "2020-06-14 23:59:59",
        "6/15/2022",
        "2022-06-15 00:00:01",
        "2021-06-15",
    ),
    *(
        "11/3/2020",
        "2/10/2021",
        "3/31/2021",
        "2020-05-03",
        "1/1/1939",
        "2/29/2020",
        "2/29/2021",
    ),
    *(
        "00/00/0000",
        "13/1/2021",
        "20211301",
        "2021-5-1",
        "2021-05-01 25:00:00",
        "4/9/21",
        "junk",
    ),
    *("", " ", None),
]
SOURCES = ["OBIT", "obit ", "STATE", "KIN", "ALL", "unknown", "", " ", None]
SCORES = [
    *(
        "100",
        "100",
        "100.0",
        " +100",
        "99.5",
        "95",
        "90",
        "90.0",
        "80",
        "79",
        "0",
        "-0",
        "-1",
    ),
    *("1e2", "100.", ".5", "NaN", "", " ", None),
]

FILES = [
    ("2020/Nov-20", "death_audit_20201109.csv", datetime(2020, 10, 30, 23)),
    ("2020/Dec-20", "death_audit_20201228.csv", datetime(2020, 12, 28, 6)),
    ("2021/Mar-21", "death_audit_20210329.csv", datetime(2021, 3, 14, 2, 30)),
    ("2021/Apr-21", "death_audit_20210329.csv", datetime(2021, 4, 22, 5)),
    ("2021/May-21", "death_audit_20210503.csv", datetime(2021, 5, 3)),
    ("2021/May-21", "öst_death_audit [100%+].csv", datetime(2021, 5, 26, 7)),
    ("2021/Jun-21", "death_audit_20210503.csv", datetime(2021, 6, 1)),
    ("2021/Jun-21", "death_audit_20210607.csv", datetime(2021, 6, 7, 7)),
    ("2021/Jun-21", "death_audit_20210607 (1).csv", datetime(2021, 6, 7, 7)),
    ("2021/Jun-21", "death_audit_20210607.csv.bak", datetime(2021, 6, 8, 7)),
    ("2021/Jun-21", "DEATH_AUDIT_20210609.CSV", datetime(2021, 6, 9, 7)),
    ("2021/Jun-21", "death_audit_copy.csv", datetime(2021, 6, 10, 7)),
    ("2021/Jun-21", "death_audit_empty.csv", datetime(2021, 6, 9, 9)),
]
DEATH_TIMESTAMPS = [
    datetime(2021, 5, 1),
    datetime(2021, 5, 3, 17, 30),
    datetime(2020, 12, 20),
    None,
]
EVENT_TIMESTAMPS = [
    *(arrival + timedelta(days=days) for *_, arrival in FILES[1:8] for days in (0, 14)),
    *(
        datetime(2021, 6, 14),
        datetime(2021, 6, 14, 0, 0, 1),
        datetime(2021, 5, 17, 0, 0, 1),
    ),
]

HEADER = "SS,LN,FN,DB,G,F_DOD,SRC,Q_FACTOR"
MALFORMED_LINES = [
    "",
    " ",
    "1,2",
    '1,"open,,,,,,',
    '1,a"b,,,,,,',
    '1,"a"b,,,,,,',
    "1,,,,,,,,,,,",
]


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to Parquet. Omitted tables are empty; short rows are padded with nulls."""
    for name, ddl in SCHEMAS.items():
        fields = (field.split() for field in ddl.split(","))
        schema = pa.schema((column, ARROW_TYPES[dtype]) for column, dtype in fields)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, deterministically for a given seed."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_key() -> str | None:
        return choice(
            choice([[HOT_KEY], VALID_KEYS, VALID_KEYS, VALID_KEYS, EDGE_CASE_KEYS])
        )

    def make_report_fields() -> tuple:
        person = (
            choice(LAST_NAMES),
            choice(FIRST_NAMES),
            choice(BIRTH_DATES),
            choice(["F", "m", None]),
        )
        score = "110" if rng.random() < 0.01 else choice(SCORES)
        return make_key(), *person, choice(DEATH_DATES), choice(SOURCES), score

    def make_person_record(rec_no: int) -> tuple:
        entered_at = choice(EVENT_TIMESTAMPS) if rng.random() < 0.3 else None
        birth_date = choice(
            [datetime(1940, 1, 2, 8), datetime(1941, 3, 4), datetime(2021, 5, 2), None]
        )
        identity = (
            choice(LAST_NAMES),
            choice(FIRST_NAMES),
            birth_date,
            choice(["F", "M", None]),
        )
        return (
            rec_no,
            make_key(),
            choice(DEATH_TIMESTAMPS),
            entered_at,
            choice([*EVENT_TIMESTAMPS, *DEATH_TIMESTAMPS]),
            *identity,
        )

    def make_clerk_entry(entry_id: int) -> tuple:
        called_at = choice(EVENT_TIMESTAMPS)
        received_at = called_at + timedelta(days=choice([0, 1, 130]))
        flags = (choice([0, 0, 1, 2, None]) for _ in range(6))
        return (
            entry_id,
            make_key(),
            choice(DEATH_TIMESTAMPS),
            called_at,
            received_at,
            choice(FIRST_NAMES),
            *flags,
        )

    def make_csv_line(header: str) -> str:
        if rng.random() < 0.2:
            return choice([*MALFORMED_LINES, header])
        values = dict(zip(HEADER.split(","), make_report_fields()))
        columns = header.replace('"', "").lstrip("\N{BYTE ORDER MARK}").split(",")
        return ",".join(
            _format_csv_field(values.pop(name, "x"), rng.random() < 0.2)
            for name in columns
        )

    file_ids = rng.sample(range(1, 100), len(FILES))
    *populated_file_ids, duplicate_file_id, _ = file_ids
    reports = [
        (
            choice([*populated_file_ids, 0]),
            *make_report_fields(),
            choice([None, "", 'a "b", c']),
        )
        for _ in range(600)
    ]
    reports += [
        (duplicate_file_id, *row[1:])
        for row in reversed(reports)
        if row[0] == populated_file_ids[1]
    ]
    records = [make_person_record(rec_no) for rec_no in range(200)]
    clerk_entries = [
        make_clerk_entry(entry_id) for entry_id in rng.sample(range(1000), 200)
    ]
    headers = [
        *(
            HEADER,
            f"\N{BYTE ORDER MARK}{HEADER}",
            f",{HEADER},SS",
            HEADER.replace("SS", "ss"),
        ),
        *(",".join(f'"{name}"' for name in reversed(HEADER.split(","))), ""),
    ]
    return {
        "audit_files": [
            (file_id, *file, datetime(2019, 1, 1))
            for file_id, file in zip(file_ids, FILES)
        ],
        "audit_rows": [(row_id, *row) for row_id, row in enumerate(reports, start=-5)],
        "csv_lines": [("alone.csv", 4, HEADER)]
        + [
            (
                f"raw {file_index}+%.csv",
                3 * line_index + 2,
                make_csv_line(header) if line_index else header,
            )
            for file_index, header in enumerate(headers)
            for line_index in range(60)
        ],
        "person_records": records[10:],
        "person_records_prior": [
            choice([row, make_person_record(row[0])])[:5] for row in records[:190]
        ],
        "clerk_entries": clerk_entries + clerk_entries[:30],
        "review_verdicts": [
            (rng.randrange(700), choice(EVENT_TIMESTAMPS[:2]), choice([0, 1, 1, None]))
            for _ in range(600)
        ],
        "file_ledger": [
            *((name,) for _, name, _ in (FILES[0], FILES[0], FILES[4])),
            *(
                ("x_5202105202105.csv",),
                ("death_audit_20210607.CSV",),
                ("Ω",),
                ("😀",),
                ("",),
            ),
        ],
        "reprocess_requests": [
            (request_id, EVENT_TIMESTAMPS[0], text)
            for request_id, text in enumerate(
                [
                    "5/2021",
                    " 05/2021 ",
                    "11/2020",
                    "13/2020",
                    "0/2021",
                    "%/2021",
                    "",
                    "06/2021\n",
                ]
            )
        ],
    }


def _format_csv_field(value: str | None, always_quote: bool) -> str:
    value = value or ""
    if always_quote or '"' in value or "," in value:
        return '"' + value.replace('"', '""') + '"'
    return value
