"""File-by-file reference implementation of the raw zone and its arrival rules, without Spark."""

from __future__ import annotations

import hashlib
import io
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from lakewarden.schemas import TABLES
from lakewarden.statements import load_sql
from tests.support import run_sql


def reference_mask(text: str | None) -> str | None:
    return None if text is None else hashlib.sha256(text.encode()).hexdigest()[:12]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@dataclass
class StoredFile:
    """A stored object; `content` is None if it cannot be read."""

    bucket: str
    key: str
    modified: datetime
    size: int
    content: pa.Table | None

    def __post_init__(self) -> None:
        self.env, self.domain, self.table = [
            *self.key.split("/"),
            "unknown",
            "unknown",
        ][:3]
        self.readable = self.content is not None
        self.rows = self.content.to_pylist() if self.readable else []
        self.columns = self.content.column_names if self.readable else []
        table_spec = TABLES.get(self.table)
        self.missing = (
            [name for name in table_spec.required if name not in self.columns]
            if table_spec
            else []
        )
        self.passes = bool(self.rows) and not self.missing
        self.transforms = self.readable and (
            not table_spec or set(table_spec.needed) <= set(self.columns)
        )
        self.is_routed = self.env == "dev" and self.domain in ("insurance", "pharma")


def list_stored_files(
    data_dir: str, prefix: str = "", suffix: str = ".parquet"
) -> list[StoredFile]:
    """Return the objects whose keys match `prefix` and `suffix`, oldest first."""
    files = []
    for row in read_rows(data_dir, "raw_objects"):
        key, data = row["object_key"], row["file_bytes"]
        if key.startswith(prefix) and key.endswith(suffix):
            try:
                content = pq.read_table(io.BytesIO(data))
            except (pa.ArrowException, OSError):
                content = None
            files.append(
                StoredFile(
                    row["bucket_name"], key, row["last_modified"], len(data), content
                )
            )
    return sorted(files, key=lambda file: (file.modified, file.key))


def get_announced_files(
    data_dir: str,
) -> dict[int, dict[int, tuple[str, StoredFile | None]]]:
    """Map notification ID and record position to the key to validate and its file, if it exists."""
    files_by_location = {
        (file.bucket, file.key): file for file in list_stored_files(data_dir)
    }
    files_by_notification = defaultdict(dict)
    _, records = run_sql(load_sql("plans/explode_notifications"), data_dir)
    for notification_id, _, position, bucket, key in records:
        if key and key.startswith("dev/") and key.endswith(".parquet"):
            files_by_notification[notification_id][position] = (
                key,
                files_by_location.get((bucket, key)),
            )
    return files_by_notification


def list_accepted_files(data_dir: str) -> list[StoredFile]:
    """Return the routed files from notifications whose files all pass validation."""
    accepted = {}
    for records in get_announced_files(data_dir).values():
        if all(file and file.passes for _, file in records.values()):
            accepted |= {key: file for key, file in records.values() if file.is_routed}
    return list(accepted.values())
