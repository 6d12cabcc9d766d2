"""Small edge-case input tables with ties, nulls, duplicates, extreme values and hot keys.

All data is synthetic, including the deliberately malformed CSV and JSON lines.
"""

import json
import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from swipesieve.schema import CSV_SCHEMA, FEATURES
from tests.support import INPUT_TABLES

# Each table is split into this many files, in arbitrary row order, so streams can be fed incrementally.
NUM_BATCHES = 3

HOT_CARD_ID = 7
HOT_TRANSACTION_ID = 63

_LOADED_IDS = [
    -(2**40),
    -65,
    -64,
    -1,
    *range(200),
    *range(256, 320),
    383,
    384,
    2**53 + 1,
    2**62,
]
_LATER_IDS = [*range(400, 420), 2**62 + 2]
_FIELDS = CSV_SCHEMA.fieldNames()
_EDGE_CASE_NUMBERS = [None, None, math.nan, math.inf, -math.inf, -0.0]
_TEXTS = [
    None,
    "",
    "chip",
    "Chip",
    " chip",
    "missing",
    "caf\xe9",
    "cafe\N{COMBINING ACUTE ACCENT}",
]
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
_TEXTS += ["\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\N{CREDIT CARD}"]
_MEMOS = [
    None,
    "",
    'said "no"\r\nthen \\ yes',
    "\N{LINE SEPARATOR}\x00",
    "\xfc" * 12_000,
]
_LABEL_VALUES = [0, 0, 0, 1, 1, None, -1, 2]
# The US daylight saving transition, the last day of the training period and two later dates.
_DAYS = [
    datetime(2025, 3, 9),
    datetime(2025, 3, 16),
    datetime(2025, 3, 17),
    datetime(2025, 3, 24),
]

_INVALID_CELLS = [
    "NaN",
    "n/a",
    " 1",
    "1.",
    ".5",
    "1e",
    "0x10",
    "1d",
    '"1',
    '""1""',
    "١",
    '"',
]
_VALID_CELLS = [
    "",
    '""',
    '"2.5"',
    "+3",
    "-0",
    "007",
    "1e+05",
    "2E-3",
    "12345678901234567890",
]
_CLASS_CELLS = ["1.0", "2147483648", "-2147483648", "", '"1"', "+1"]
_EDGE_CASE_JSON = [
    "",
    "  ",
    "null",
    "17",
    '[{"transaction_id":1}]',
    "{}",
    '{"transaction_id":null}',
    '{"transaction_id":"5"}',
    '{"transaction_id":5.0}',
    '{"transaction_id":9223372036854775808}',
    '{"Transaction_ID":5}',
    '{"meta":{"transaction_id":5}}',
    '{"transaction_id":5,"V1":',
    '{"transaction_id":5} trailing',
    '{"transaction_id":5}{"transaction_id":6}',
    '{"transaction_id":5},{"transaction_id":6}',
    "{'transaction_id':5}",
    ' {"transaction_id":500} ',
    '{"transaction_id":501,"V1":"12.5","V2":"NaN","V3":true,"V4":[1],"V5":{"a":1},"V6":"","Amount":3}',
    '{"transaction_id":502,"amount":4,"CLASS":1,"extra":null,"flag":false,"tags":[]}',
    '{"transaction_id":503,"Class":1.0,"note":"a } and a : and a \\" inside"}',
    '{"Class":2147483648,"V1":1e2,"V2":123456789012345678901234567890,"transaction_id":-504}',
]

_COLUMN_TYPES = {
    **dict.fromkeys(
        [*FEATURES, "risk_score", "credit_limit", "base_margin"], pa.float64()
    ),
    **dict.fromkeys(["class_label", "fraud", "batch_no"], pa.int32()),
    "inputs": pa.list_(pa.struct({"feature": pa.string(), "fill_value": pa.float64()})),
    "nodes": pa.list_(
        pa.struct(
            {
                "tree_no": pa.int32(),
                "node_no": pa.int32(),
                "feature": pa.string(),
                "threshold": pa.float64(),
                "node_value": pa.float64(),
            }
        )
    ),
}


def write_batch(
    output_dir: Path, batch_index: int, table_names: Iterable[str] = INPUT_TABLES
) -> None:
    """Write one batch of each named table to ``output_dir`` as a Parquet file."""
    for name in table_names:
        table = _build_tables()[name]
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(list(range(batch_index, len(table), NUM_BATCHES))),
            table_dir / f"{batch_index}.parquet",
        )


def write_all_batches(
    output_dir: Path, table_names: Iterable[str] = INPUT_TABLES
) -> None:
    """Write every batch of the named tables."""
    for batch_index in range(NUM_BATCHES):
        write_batch(output_dir, batch_index, table_names)


def write_empty_tables(output_dir: Path) -> None:
    """Write every table with no rows, except ``model_versions``, which is written in full."""
    for name, table in _build_tables().items():
        pq.write_table(
            table if name == "model_versions" else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )


@cache
def _build_tables() -> dict[str, pa.Table]:
    draw = random.Random(11)
    builders = {
        "card_transactions": _generate_payments,
        "label_feed": _generate_labels,
        "feature_updates": _updates,
        "csv_lines": _generate_csv_lines,
        "landing_lines": _generate_landing_lines,
        "card_profiles": _generate_profiles,
        "stage_requests": _generate_stage_requests,
        "model_versions": _models,
    }
    tables = {}
    for name, build_rows in builders.items():
        rows = build_rows(draw)
        draw.shuffle(rows)
        tables[name] = pa.table(
            {
                key: pa.array([row[key] for row in rows], _COLUMN_TYPES.get(key))
                for key in rows[0]
            }
        )
    return tables


def _random_timestamp(draw: random.Random, nullable: bool = False) -> datetime | None:
    """Return a timestamp on or near the hour, so many values tie or are exactly an hour or a day apart."""
    if nullable and draw.random() < 0.05:
        return None
    return draw.choice(_DAYS) + timedelta(
        hours=draw.randrange(6), microseconds=draw.choice([0, 0, 0, 1, -1, 250_001])
    )


def _features(draw: random.Random) -> dict[str, float | None]:
    edge_case_rate = draw.choice([0, 0, 0, 0.1, 0.9])
    return {
        name: (
            draw.choice(_EDGE_CASE_NUMBERS)
            if draw.random() < edge_case_rate
            else draw.randrange(-12, 13) / 4
        )
        for name in FEATURES
    }


def _random_transaction_id(draw: random.Random) -> int | None:
    """Sample a transaction ID, skewed so that the hot key is returned about a third of the time."""
    id_pools = [[HOT_TRANSACTION_ID], _LOADED_IDS[:40], _LOADED_IDS, _LATER_IDS, [None]]
    return draw.choice(draw.choices(id_pools, [10, 9, 5, 5, 1])[0])


def _random_card_id(draw: random.Random) -> int:
    return draw.choice([HOT_CARD_ID, draw.randrange(20), draw.randrange(20)])


def _with_duplicates(rows: list[dict], draw: random.Random) -> list[dict]:
    return rows + draw.sample(rows, 20) + rows[:1] * 40


def _generate_payments(draw: random.Random) -> list[dict]:
    rows = [
        {
            "card_id": None if draw.random() < 0.05 else _random_card_id(draw),
            "occurred_at": _random_timestamp(draw, nullable=True),
            **_features(draw),
            "class_label": draw.choice(_LABEL_VALUES),
            "entry_mode": draw.choice(_TEXTS),
            "merchant_category": draw.choice([*_TEXTS, f"rare {draw.randrange(99)}"]),
            "card_present": draw.choice(["Y", "N", None]),
            "risk_score": draw.choice(
                [
                    *_EDGE_CASE_NUMBERS,
                    -0.2,
                    1.0,
                    1.5,
                    0.29,
                    0.57,
                    0.58,
                    draw.random(),
                    draw.random(),
                ]
            ),
            "memo": draw.choice(_MEMOS),
        }
        for _ in _LOADED_IDS[10:]
    ]
    duplicate_charges = rows[:10]
    return [
        {"transaction_id": key, **row}
        for key, row in zip(_LOADED_IDS, rows + duplicate_charges, strict=True)
    ]


def _generate_labels(draw: random.Random) -> list[dict]:
    rows = [
        {
            "label_id": label_id,
            "transaction_id": (
                999 if label_id % 50 == 49 else _random_transaction_id(draw)
            ),
            "labeled_at": _random_timestamp(draw),
            "fraud": draw.choice(_LABEL_VALUES),
        }
        for label_id in range(300)
    ]
    return _with_duplicates(rows, draw)


def _updates(draw: random.Random) -> list[dict]:
    common_feature_sets = [
        _features(draw),
        dict.fromkeys(FEATURES),
        dict.fromkeys(FEATURES, math.nan),
    ]
    rows = [
        {
            "update_id": update_id,
            "transaction_id": _random_transaction_id(draw),
            "batch_no": draw.choice([1, 2, 3, 5, 7, 8]),
            "arrived_at": _random_timestamp(draw),
            "changed_at": _random_timestamp(draw, nullable=True),
            **draw.choice([*common_feature_sets, _features(draw), _features(draw)]),
        }
        for update_id in range(300)
    ]
    return _with_duplicates(rows, draw)


def _generate_csv_lines(draw: random.Random) -> list[dict]:
    def generate_line(column_index: int = 0, cell: str = "0") -> str:
        cells = [
            str(draw.randrange(99)),
            *(str(draw.randrange(-12, 13) / 4) for _ in _FIELDS[2:]),
            draw.choice("01"),
        ]
        cells[column_index] = cell
        return ",".join(cells)

    headers = [",".join(_FIELDS), ",".join(f'"{name}"' for name in _FIELDS)]
    lines = [generate_line() for _ in range(150)]
    lines += [
        generate_line(draw.randrange(1, 30), cell)
        for cell in _INVALID_CELLS + _VALID_CELLS
    ]
    lines += [generate_line(30, cell) for cell in _CLASS_CELLS]
    lines += [
        "",
        " ",
        "," * 30,
        "1,2",
        generate_line() + ",1",
        generate_line(0, "3000000000"),
        lines[0],
        *headers,
    ]
    draw.shuffle(lines)
    lines_by_file = {2**40: lines[:120], -3: lines[120:150], 5: lines[150:], 6: []}
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in lines_by_file.items()
        for line_no, text in enumerate([draw.choice(headers), *file_lines], start=1)
    ]


def _generate_landing_lines(draw: random.Random) -> list[dict]:
    def generate_line() -> str:
        fields = [
            ("transaction_id", _random_transaction_id(draw)),
            ("Class", draw.choice(_LABEL_VALUES)),
        ]
        fields += [(name, draw.randrange(-12, 13) / 4) for name in _FIELDS[:-1]]
        draw.shuffle(fields)
        return json.dumps(dict(fields))

    lines = [generate_line() for _ in range(130)] + _EDGE_CASE_JSON
    draw.shuffle(lines)
    lines_by_file = [lines[start::8] for start in (*range(8), 0)] + [["not a record"]]
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "landed_at": landed_at,
            "line_text": text,
        }
        for file_id, file_lines in enumerate(lines_by_file)
        for landed_at in [draw.choice(_DAYS)]
        for line_no, text in enumerate(file_lines, start=1)
    ]


def _generate_profiles(draw: random.Random) -> list[dict]:
    return [
        {
            "profile_id": profile_id,
            "card_id": _random_card_id(draw) if profile_id else 99,
            "valid_from": _random_timestamp(draw),
            "card_tier": draw.choice(["gold", "gold", "gold", "Gold", None]),
            "home_region": draw.choice([None, None, None, "north"]),
            "credit_limit": draw.choice([500.0, math.nan, math.nan, None]),
        }
        for profile_id in range(300)
    ]


def _generate_stage_requests(draw: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "model_name": draw.choice(
                ["busy", "busy", "busy", "Busy", f"issuer_{draw.randrange(9)}"]
            ),
            "model_version": draw.randrange(1, 60),
            "stage": draw.choice(
                [
                    "Production",
                    "PRODUCTION",
                    "production",
                    "Staging",
                    " Staging",
                    "None",
                    "Archived",
                ]
            ),
            "archive_existing": draw.choice([True, False, False, False, None]),
            "requested_at": _random_timestamp(draw),
        }
        for request_id in range(300)
    ]


def _models(draw: random.Random) -> list[dict]:
    def build_subtree(tree_no: int, node_no: int, features: list[str]) -> list[tuple]:
        value = draw.randrange(-4, 5) / 4
        if tree_no == 1 or node_no > 7 or (node_no > 1 and draw.random() < 0.3):
            return [(tree_no, node_no, None, None, value)]
        split_node = (
            tree_no,
            node_no,
            draw.choice(features),
            draw.randrange(-4, 5) / 4,
            value,
        )
        return [
            split_node,
            *build_subtree(tree_no, 2 * node_no, features),
            *build_subtree(tree_no, 2 * node_no + 1, features),
        ]

    def build_model(
        name: str, version: int, stage: str, promoted_at: datetime | None
    ) -> dict:
        unused_feature, *split_features = draw.sample(FEATURES, 7)
        return {
            "run_id": f"{name}/{version}",
            "model_name": name,
            "model_version": version,
            "stage": stage,
            "promoted_at": promoted_at,
            "base_margin": -0.25,
            "inputs": [
                (feature, draw.randrange(-4, 5) / 4)
                for feature in (*split_features, unused_feature)
            ],
            "nodes": [
                node
                for tree_no in range(1, 7)
                for node in build_subtree(tree_no, 1, split_features)
            ][::-1],
        }

    return [
        build_model("fraud_model", 2, "Archived", _DAYS[0] + timedelta(hours=2)),
        build_model("fraud_model", 3, "Archived", _DAYS[3]),
        build_model("fraud_model", 9, "Production", _DAYS[2]),
        build_model("fraud_model", 10, "Production", _DAYS[2]),
        build_model("fraud_model", 11, "Staging", None),
        build_model("other_model", 12, "Production", _DAYS[0]),
    ]
