"""Small edge-case tables: nulls, ties, inconsistent casing, hot keys and corrupt JSON and Parquet.

All data is synthetic, including the names and the corrupt content.
"""

from __future__ import annotations

import io
import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.schemas import TABLES
from lakewarden.sources.tables import SCHEMAS

BUCKET = "test-raw"
# Falls in New York's daylight saving gap, so a time zone conversion would shift it.
START = datetime(2024, 3, 10, 2, 0)

NAMES = ["Ada Quill", "ada quill ", "Bo O'Hara", "Żak 😀", "", "None", "Ivo Renn"]
DRUG_NAMES = [
    "Alvoril",
    "Alvoril",
    " ALVORIL",
    "Alvorli",
    "Bexatéß",
    "Bexat",
    "Cy",
    "",
    "Dormaxin",
]
DATES = [
    date(2023, 12, 31) + timedelta(days)
    for days in (0, 1, 7, 31, 32, 56, 60, 63, 365, 600, 800)
]
TIMESTAMPS = [
    START + timedelta(seconds=s)
    for s in (-1, 0, 0.000001, 600, 600.5, 3600, 90 * 86400)
]
AMOUNTS = [
    Decimal(text) for text in ("0.00", "-9000.50", "10000.00", "10000.01", "12.34")
]

VALUE_POOLS = {
    "policy_number": ["P0"] * 5 + ["P1", "P2", "P3", "P4", "P5", "p1 ", "P404"],
    "claimant_name": NAMES,
    "policy_holder": NAMES,
    "ssn_last4": ["0042", "0042", "7", ""],
    "claim_type": ["fire", "fire", "Fire ", "theft"],
    "policy_type": ["home", "Home", "motor"],
    "status": [
        "approved",
        "approved",
        "denied",
        " Submitted",
        "in_review",
        "\tsubmitted",
    ],
    "adjuster_id": ["A1", "a1", " "],
    "ndc_code": ["D0", "D0", "D0", "D1", "D2", "d1", "D404"],
    "drug_name": DRUG_NAMES,
    "drug_class": ["Beta Blocker", "beta blocker", "ÉTHER "],
    "adverse_event_type": ["skin", "skin", "Skin", "liver"],
    "severity": ["severe", "severe", "Severe", "severe ", "mild"],
    "outcome": ["ongoing", "Ongoing", "resolved"],
    "narrative": ["A rash.", " a RASH. ", "  ", "long " * 40, "long " * 40 + "\nend"],
    "date": DATES,
    "timestamp_ntz": TIMESTAMPS,
    "string": ["x"],
}
MALFORMED_VALUES = [
    *(
        "",
        " 1",
        "1e3",
        "+1",
        ".5",
        "5.",
        "1\n",
        "١٢",
        "-0.005",
        "99999999.995",
        "9999999999.995",
    ),
    *("2024-02-30", "2024-1-5", "0000-01-01", "2024-01-05\n", "2024-01-05T10:00:00"),
    *("2024-01-05 24:00:00", "2024-01-05 10:00:00.1234567", "😀😀😀😀", "x" * 101),
    *(None, 42, True, [1], {"a": 1}),
]
MALFORMED_DOCUMENTS = [
    *(
        "",
        " ",
        "[]",
        "null",
        "{}",
        '{"claim_id": "C1"}',
        "<html>",
        '[{"claim_id": "C1"}, {"cla',
    ),
    *(
        "[{}] trailing",
        "[{}][{}]",
        "[{}],[{}]",
        "[{}]]",
        "[{}, 3]",
        "[{}, null]",
        '["{}"]',
    ),
    *("[[{}]]", "[{'claim_id': 'C1'}]"),
]


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def parquet_bytes(table: pa.Table) -> bytes:
    sink = io.BytesIO()
    pq.write_table(table, sink)
    return sink.getvalue()


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every table to `folder` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_source_rows(
    table_name: str, count: int, rng: random.Random | None = None
) -> list[dict]:
    """Generate source table rows with keys C0, C1, ... (or P0, A0, D0) and edge-case values."""
    rng, table = rng or random.Random(1), TABLES[table_name]
    pools = {
        field.name: VALUE_POOLS.get(field.name, VALUE_POOLS.get(field.type, AMOUNTS))
        + [None] * field.nullable
        for field in table.fields
    }
    return [
        {column: rng.choice(pool) for column, pool in pools.items()}
        | {table.key: f"{table_name[0].upper()}{i}"}
        for i in range(count)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    row_counts = {"claims": 400, "policies": 25, "adverse_events": 400, "drugs": 6}
    objects = _make_raw_objects(rng)
    keys = [obj["object_key"] for obj in objects]
    return {
        name: make_source_rows(name, count, rng) for name, count in row_counts.items()
    } | {
        "load_rows": _make_load_rows(rng, row_counts),
        "claim_feed": _make_documents(rng, "claims"),
        "event_feed": _make_documents(rng, "adverse_events"),
        "raw_objects": objects,
        "notifications": _make_notifications(rng, keys),
        "audit_runs": _make_audit_runs(rng, keys),
        "job_runs": _make_job_runs(rng, keys),
        "stage_logs": _make_stage_logs(rng),
    }


def _make_json_record(rng: random.Random, table_name: str, base_key: int) -> dict:
    """Generate a JSON-serializable source row with a key near `base_key` and one field omitted."""
    [row] = make_source_rows(table_name, 1, rng)
    row[TABLES[table_name].key] = (
        f"{table_name[0].upper()}{base_key + rng.choice([0, 0, *range(-5, 15)])}"
    )
    del row[rng.choice(list(row))]
    return {
        column: None if value is None else str(value) for column, value in row.items()
    }


def _make_load_rows(rng: random.Random, row_counts: Mapping[str, int]) -> list[dict]:
    submissions = [
        ("claims", text) for text in ("", "[]", "null", '"x"', "{} {}", '{"claim_id"')
    ]
    submissions += [("Claims", "{}"), ("payments", "not JSON")]
    for _ in range(900):
        table_name = rng.choice(list(TABLES))
        record = _make_json_record(rng, table_name, row_counts[table_name]) | {
            "comment": "ignored"
        }
        if rng.random() < 0.7:
            record[rng.choice(list(record))] = rng.choice(MALFORMED_VALUES)
        submissions.append((table_name, json.dumps(record)))
    return [
        {
            "load_seq": seq,
            "target_table": table_name,
            "submitted_at": rng.choice(TIMESTAMPS),
            "row_json": text,
        }
        for seq, (table_name, text) in enumerate(submissions)
    ]


def _make_documents(rng: random.Random, table_name: str) -> list[dict]:
    edge_case_pools = {
        "amount_claimed": [10000, 10000.01, 12.34, -0.125, "n/a", "12.5", True, None],
        "ssn_last4": [42, "0042", None],
        "report_date": ["2024-01-05", "2024-01-05", "2024-02-30", "2024-1-5"],
        "concomitant_medications": [
            [],
            ["Cy", " cy", None, ""],
            ["alvoril", "Bexat"],
            "Cy",
            None,
        ],
        "channel": [{"kind": "mail"}],
    }
    texts = list(MALFORMED_DOCUMENTS)
    for _ in range(25):
        records = [
            _make_json_record(rng, table_name, 400)
            | {
                field: rng.choice(pool)
                for field, pool in edge_case_pools.items()
                if rng.random() < 0.8
            }
            for _ in range(rng.randrange(12))
        ]
        texts.append(json.dumps(records, indent=rng.choice([None, 2])))
    return [
        {"file_id": file_id, "received_at": rng.choice(TIMESTAMPS), "json_text": text}
        for file_id, text in enumerate([*texts, texts[-1]])
    ]


def _make_raw_objects(rng: random.Random) -> list[dict]:
    content_by_key = {}
    for name, table in TABLES.items():

        def make_sample(name: str = name) -> pa.Table:
            return make_arrow_table(
                name, rng.choices(make_source_rows(name, 4, rng), k=4) + [{}]
            )

        valid_bytes = parquet_bytes(make_sample())
        float_schema_fields = [
            field.with_type(pa.float64()) if field.name in table.amounts else field
            for field in make_sample().schema
        ]
        variants = [
            *(pa.concat_tables([make_sample(), make_sample()]) for _ in range(6)),
            make_sample().cast(pa.schema(float_schema_fields)),
            make_sample().slice(0, 0),
            make_sample().slice(0, 0).drop_columns(list(table.required[:2])),
            make_sample().select(table.columns[::-1]),
            make_sample().drop_columns([table.needed[-1]]),
            make_sample().rename_columns(
                {table.required[-1]: table.required[-1].upper()}
            ),
            make_sample().append_column(
                "payee, in full", pa.array([*NAMES[:3], NAMES[0], None])
            ),
        ]
        corrupt_files = [
            b"",
            b"junk",
            valid_bytes[:-20],
            valid_bytes[:4] + b"\xff" * 40 + valid_bytes[44:],
        ]
        for i, content in enumerate([*map(parquet_bytes, variants), *corrupt_files]):
            content_by_key[
                f"dev/{table.domain}/{name}/2024/03/10/0200{i:02}/{name}.parquet"
            ] = content
    claims_bytes = next(iter(content_by_key.values()))
    for key in (
        *(
            "dev/insurance/payments/a.parquet",
            "dev/finance/claims/a.parquet",
            "dev/a.parquet",
        ),
        *(
            "prod/insurance/claims/a.parquet",
            "dev/pharma/claims/a.parquet",
            "dev/pharma/a.parquet",
        ),
        *(
            "dev/insurance//a.parquet",
            "dev/insurance/claims/a.PARQUET",
            "dev/insurance/",
            "notes",
        ),
        *(
            "dev/insurance/claims/a.json",
            "dev/pharma/adverse_events/a.json",
            "dev/x/_SUCCESS",
        ),
    ):
        content_by_key[key] = (
            claims_bytes if key.lower().endswith(".parquet") else b"." * 256
        )
    tags = [
        "env=dev",
        "env=tst",
        "env",
        "domain=insurance",
        "classification=sensitive",
        "pii=a=b",
    ]
    return [
        {
            "object_key": key,
            "bucket_name": BUCKET,
            "last_modified": rng.choice(TIMESTAMPS),
            "tagging": "&".join(rng.choices([*tags, "table="], k=rng.randrange(6)))
            or None,
            "file_bytes": content,
        }
        for key, content in content_by_key.items()
    ]


def _make_notifications(rng: random.Random, keys: list[str]) -> list[dict]:
    def make_record(key: str, bucket: str = BUCKET) -> dict:
        return {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}

    edge_cases = [
        {},
        None,
        {"s3": {"object": {"key": keys[0]}}},
        make_record(keys[0], "other"),
    ]
    records = [
        *map(make_record, keys),
        *edge_cases,
        make_record("dev/insurance/claims/gone.parquet"),
    ]
    batches = (
        [[record] for record in records[5:]] + [[make_record(keys[0])] * 2] * 30 + [[]]
    )
    batches += [rng.choices(records, k=3) for _ in range(30)]
    payloads = [json.dumps({"Records": batch}) for batch in batches]
    payloads += [
        "",
        '{"Event": "test"}',
        '{"Records": {}}',
        payloads[0][:-3],
        payloads[0] + "x",
    ]
    rows = [
        {"notification_id": i, "sent_at": rng.choice(TIMESTAMPS), "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    return rng.sample(rows + rows[::3], k=len(rows + rows[::3]))


def _make_audit_runs(rng: random.Random, keys: list[str]) -> list[dict]:
    uris = [f"s3://{BUCKET}/{key}" for key in keys] + [
        f"s3://{BUCKET}/gone.parquet",
        None,
    ]
    pipeline_names = (
        ["rds_extract_insurance_claims"] * 20
        + ["glue_trigger_a_b"] * 9
        + ["rdsXextract_a"]
    )
    return [
        {
            "run_id": run_id,
            "pipeline_name": rng.choice(
                [*pipeline_names, f"rds_extract_rare_{run_id % 3}"]
            ),
            "source_table": rng.choice(uris),
            "target_location": rng.choice(
                [rng.choice(uris), f"glue://main/r{rng.randrange(99)}"]
            ),
            "records_extracted": rng.choice([0, 5, 10, None]),
            "status": rng.choice(
                ["success", "success", "failed", "triggered", "Success", None]
            ),
            "started_at": rng.choice([*TIMESTAMPS, None]),
        }
        for run_id in range(300)
    ]


def _make_job_runs(rng: random.Random, keys: list[str]) -> list[dict]:
    # A long retry chain with a branch, a self-referencing run, and a cycle with a run leading into it.
    parents = {i: i - 1 for i in range(1, 40)}
    parents |= {40: 7, 41: 41, 42: 43, 43: 44, 44: 42, 45: 44, 46: 999}
    states = [
        "SUCCEEDED",
        "SUCCEEDED",
        "FAILED",
        "STOPPED",
        "TIMEOUT",
        "ERROR",
        "failed",
        None,
    ]
    return [
        {
            "run_id": f"r{i}",
            "batch_id": rng.randrange(90),
            "job_name": rng.choice(["main"] * 8 + ["side"] * 3 + [f"rare{i % 9}"]),
            "run_state": rng.choice(states),
            "started_on": rng.choice(TIMESTAMPS),
            "completed_on": rng.choice([*TIMESTAMPS, None]),
            "source_key": rng.choice(
                [keys[0], *rng.choices([*keys, "dev/gone", None], k=3)]
            ),
            "previous_run_id": f"r{parents[i]}" if i in parents else None,
            "error_message": rng.choice([None, "", " 😀\n" * 30]),
        }
        for i in range(250)
    ]


def _make_stage_logs(rng: random.Random) -> list[dict]:
    messages = [
        *(
            "START request=1a\n",
            "END request=1a\n",
            "[ERROR] request=1aZ x\n",
            "ENDrequest=2b",
        ),
        *(" [ERROR] request=2b\n", "request= request=3c", " 　\t\r\n", " a  \n b \n"),
    ]
    rows = [
        {
            "log_stream": rng.choice(["busy", "busy", "busy", "Quiet", "é"]),
            "stage": rng.choice(["validate", "extract"]),
            "seq": seq,
            "ts_ms": 1_710_036_000_000
            + rng.choice([-1, 0, 1, 899_999, 900_000, 86_400_000]),
            "message": rng.choice(messages),
        }
        for seq in range(300)
    ]
    return rng.sample(rows + rows[:60] + [rows[0]] * 90, k=450)
