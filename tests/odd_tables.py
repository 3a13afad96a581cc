"""Generate a small test dataset made up mostly of edge cases. All values are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from viewtally.taxonomy import STANDARD

CONTRACTS = [
    *(f"C{i:02d}" for i in range(40)),
    *[None, "", "0", " C01", "C01 ", "c01", 'a,"b"', "back\\slash\\", "#1"],
    *["\u00e9", "e\u0301", "\uff21", "\U0001f600"],
    *["null", "C０２\t", " 0", "x" * 3000, "two\nlines", "M03"],
]
MACS = [
    *(f"M{i:02d}" for i in range(70)),
    None,
    "",
    "000000000000",
    "m:0 3",
    "00:00:00:00:00:00",
    "ß",
    "C01",
]
APPS = [
    *STANDARD.codes,
    "CHANNEL",
    "CHANNEL",
    "VOD",
    None,
    "",
    "kplus",
    " VOD ",
    "Error",
    "RADIO",
    "ſport",
    "A,B",
]
DURATIONS = [
    1800,
    1800,
    1800,
    60,
    1,
    7,
    900,
    43_200,
    86_400,
    0,
    None,
    -1800,
    -5,
    2**32 - 1,
]
RAW_DURATIONS = [
    *DURATIONS,
    1.5,
    0.25,
    "12",
    " 7 ",
    "-3.5",
    "2e1",
    "",
    "n/a",
    "5d",
    "inf",
    "0x10",
    True,
    [1],
]

# Synthetic log lines, deliberately corrupted for the tests.
MALFORMED_LINES = [
    "",
    " \t ",
    "plain text",
    "12",
    "null",
    "[]",
    '[{"_source":{"Contract":"in an array"}}]',
    '{"_source":{"Contract":"cut off"}',
    '{"_source":{"Contract":"glued"}}{"_source":{"Contract":"on"}}',
    '{"_source":{"Contract":"trailed"}} by text',
    '{"_source":{"Contract":"one brace too many"}}}',
    '{"_source":{"Contract":"extended"}},"x":1',
    '{"_source":{"Contract":"closed"}},"end":true} junk',
    '{"_source":{"Contract":"two"}},{"_id":"in a row"}',
    '{"_source":{"Contract":"list closed"}},{"_id":"x"}]} junk',
    '{}],"items":[{},{"_source":{"Contract":"list reopened"}}',
    "{'_source':{'Contract':'single quotes'}}",
    "{}",
    '{"_source":null}',
    '{"_source":"text"}',
    '{"_source":[{"Contract":"in a list"}]}',
    '{"_SOURCE":{"Contract":"wrong case"}}',
    '{"_source":{}}',
    '{"_source":{"contract":"wrong case","Net":{"Contract":"nested"}}}',
    ' { "_source" : { "TotalDuration" : 250e-1 , "AppName" : "SPORT" , "Contract" : "C\\u0030\\u0031" } } ',
    '{"_source":{"Contract":"huge","AppName":"VOD","TotalDuration":"1e999","Odd name.":false}}',
]

REQUESTS = [
    ("1", "20220401", "20220406", None, "1", "1"),
    (" 1", "20211230 ", "20230101", None, "2 ", "3"),
    ("1", "20220405", "20220405", "20220401.json", "2", "1"),
    ("1", "20220414", "20220414", None, "1", "1"),
    ("1", "20220409", "20220409", None, "1", "1"),
    ("1", "20220406", "20220401", None, "9", "9"),
    ("1", "20220231", "20220401", None, "1", "1"),
    ("1", "2022041", "20220401", None, "1", "1"),
    ("1", None, "20220401", None, "1", "1"),
    (
        "2",
        None,
        None,
        " 20220405.json,,20220405.json , odd [name]+%20.json,absent.json",
        "1",
        "3",
    ),
    ("2", "bad", "", "20220406.json,20220406.json,20220405.json", "2", "1"),
    ("2", None, None, "20220401.JSON,*.json", "1", "1"),
    ("2", None, None, None, "1", "1"),
    ("2", None, None, "20220401.json", "3", "1"),
    ("2", None, None, "20220401.json", "1", "2"),
    (None, None, None, None, None, None),
]

RULES = [
    (5, "VOD", None),
    (9, "VOD", "Phim Thuê"),
    (7, "VOD", "a.b `c`"),
    (1, None, "Thể Thao"),
    (2, "", "Contract"),
    (3, "kplus", "sport"),
    (4, "SPORT", "Sport"),
    (6, "RADIO", ""),
    (8, "NEVER SEEN", "Unused"),
    (10, "CHANNEL", "Truyền Hình"),
]

SCHEMAS = {
    "viewing_log": {
        "_id": pa.string(),
        "log_date": pa.date32(),
        "received_at": pa.timestamp("us"),
        "_source": pa.struct(
            {
                "Contract": pa.string(),
                "Mac": pa.string(),
                "AppName": pa.string(),
                "TotalDuration": pa.int64(),
            }
        ),
    },
    "log_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line_text": pa.string(),
    },
    "stored_profiles": {
        "contract": pa.string(),
        "run_day": pa.date32(),
        **dict.fromkeys(STANDARD.columns, pa.float64()),
        "total_devices": pa.int64(),
    },
    "contract_outcomes": {
        "contract": pa.string(),
        "cancelled": pa.int32(),
        "holdout": pa.bool_(),
    },
    "category_rules": {
        "rule_id": pa.int64(),
        "app_name": pa.string(),
        "category": pa.string(),
    },
    "run_requests": {
        "request_id": pa.int64(),
        **dict.fromkeys(
            [
                "mode_choice",
                "start_day",
                "end_day",
                "file_list",
                "method_choice",
                "storage_choice",
            ],
            pa.string(),
        ),
    },
}


def _source(rng: random.Random, durations: list) -> dict:
    index = rng.randrange(len(CONTRACTS))
    contract = "0" if rng.random() < 0.3 else CONTRACTS[index]
    # Most contracts use only a few devices, and some use only unmapped apps, so they have no taste categories.
    mac = (
        rng.choice(MACS[-7:])
        if rng.random() < 0.03
        else MACS[index + rng.choice([0, 0, 0, 0, 1, 2])]
    )
    app = "RADIO" if 10 <= index < 20 and contract != "0" else rng.choice(APPS)
    return {
        "Contract": contract,
        "Mac": mac,
        "AppName": app,
        "TotalDuration": rng.choice(durations),
    }


def _generate_viewing_log(rng: random.Random) -> list[tuple]:
    days = [
        date(2021, 12, 30) + timedelta(offset)
        for offset in [0, 1, 2, 3, 4, 8, 9, 40, 41, 44, 48, *range(80, 92)]
    ]
    rows = []
    for i in range(900):
        log_date = rng.choice(days)
        delay = timedelta(rng.choice([0, 1, 1, 1, 1, 2, 7, 8, 40]))
        received_at = datetime.combine(log_date, datetime.min.time()) + delay
        record_id = rng.choice([None, "", "resent", *[f"id{i}"] * 12, f"id{i // 3}"])
        source = None if rng.random() < 0.02 else _source(rng, DURATIONS)
        rows.append(
            (
                record_id,
                log_date,
                received_at + timedelta(seconds=rng.choice([0, 86_399])),
                source,
            )
        )
    multi_device_sources = [
        {"Contract": "C30", "Mac": mac, "AppName": "VOD", "TotalDuration": 5}
        for mac in MACS[30:34]
    ]
    rows += [
        (None, days[2], datetime(2022, 1, 2), source) for source in multi_device_sources
    ]
    for i, contract in enumerate(CONTRACTS[::2]):
        new_app_source = {
            "Contract": contract,
            "AppName": "SHORTS",
            "TotalDuration": DURATIONS[i % len(DURATIONS)],
        }
        rows.append((None, days[4 + i % 4], datetime(2022, 2, 10), new_app_source))
    return rows + rows[:60] + [(None, date(2022, 4, 5), datetime(2022, 4, 6), None)]


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    days = [
        "20220331",
        "20220401",
        "20220405",
        "20220406",
        "20220416",
        "20220423",
        "20220430",
        "20220501",
    ]
    non_daily_files = [
        "20220412_retry.json",
        "20220407.json.tmp",
        "20220431.json",
        "odd [name]+%20.json",
    ]
    lines = [
        ("20220414.json", ""),
        ("20220414.json", "  "),
        ("20220402.json", "no record at all"),
    ]
    for file_name in [*(f"{day}.json" for day in days), *non_daily_files]:
        sources = [_source(rng, [*RAW_DURATIONS, "NaN"]) for _ in range(90)]
        json_lines = [
            json.dumps({"_id": f"{file_name}-{i}", "_source": source})
            for i, source in enumerate(sources)
        ]
        lines += [
            (file_name, text)
            for text in [*json_lines, *json_lines[:5], *MALFORMED_LINES]
        ]
    rng.shuffle(lines)
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_stored_profiles(rng: random.Random) -> list[tuple]:
    contracts = [contract for contract in CONTRACTS[20:] if contract is not None] + [
        "gone"
    ]
    durations = [0.0, 0.0, 1800.0, 0.5, -2.0, None, math.nan]
    rows = [
        (
            rng.choice(contracts),
            date(2021, 12, rng.choice([4, 11])),
            *rng.choices(durations, k=5),
            device_count,
        )
        for device_count in [None, 0, 3] * 40
    ]
    return rows + rows[:30] + [("blank", date(2021, 12, 4), *[None] * 6)] * 2


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write each table in SCHEMAS as a Parquet file. Tables missing from `tables` are written empty."""
    data_dir.mkdir(parents=True)
    for name, fields in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in tables.get(name, [])], pa.schema(fields)
        )
        with open(data_dir / f"{name}.parquet", "wb") as file:
            pq.write_table(table, file)


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    labelled_contracts = [contract for contract in CONTRACTS if contract is not None]
    write_tables(
        data_dir,
        {
            "viewing_log": _generate_viewing_log(rng),
            "log_lines": _generate_log_lines(rng),
            "stored_profiles": _generate_stored_profiles(rng),
            "contract_outcomes": [
                *(
                    (contract, rng.choice([0, 0, 1, 2]), i % 3 == 2)
                    for i, contract in enumerate(labelled_contracts)
                ),
                ("never seen", 1, True),
            ],
            "category_rules": RULES,
            "run_requests": [
                (request_id, *request) for request_id, request in enumerate(REQUESTS)
            ],
        },
    )
