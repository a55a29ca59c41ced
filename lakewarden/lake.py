"""Data lake storage layout (`Lake`) and job run metadata (`Run`)."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from lakewarden.functions.masking import MASK_LENGTH

DEFAULT_ENV = "dev"
PATH_TIMESTAMP_FORMAT = "%Y/%m/%d/%H%M%S"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, the convention for all lake timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def safe_join_path(root: str, *parts: str) -> str:
    """Join `parts` onto `root`, rejecting empty, `.` and `..` segments to prevent path traversal."""
    for part in parts:
        if any(segment in ("", ".", "..") for segment in part.split("/")):
            raise ValueError(f"{part!r} is not a usable path below {root}")
    return "/".join((root.rstrip("/"), *parts))


@dataclass(frozen=True)
class Run:
    """A single job execution. All of its outputs share the same UTC start time."""

    started_at: datetime = field(default_factory=utc_now)
    token: str = field(default_factory=lambda: uuid.uuid4().hex[:8])

    @property
    def id(self) -> str:
        return f"{self.started_at:%Y%m%dT%H%M%S%f}-{self.token}"

    @property
    def stamp(self) -> str:
        return self.started_at.strftime(PATH_TIMESTAMP_FORMAT)

    @property
    def iso_time(self) -> str:
        return self.started_at.replace(tzinfo=timezone.utc).isoformat(
            timespec="microseconds"
        )


@dataclass(frozen=True)
class Lake:
    """Root URIs of the three data lake zones, on any file system that Spark can write to.

    `raw` stores data as received, including PII. `processed` stores data that analysts may read.
    `control` stores audit entries, tags, reports and streaming checkpoints.

    All jobs mask data using the lake's `mask_salt` and `mask_length`. Masked values only match
    while both settings stay the same, so choose them before the first run.
    """

    raw: str
    processed: str
    control: str
    env: str = DEFAULT_ENV
    mask_salt: str = field(default="", repr=False)
    mask_length: int = MASK_LENGTH

    def __post_init__(self) -> None:
        required = ("raw", "processed", "control", "env")
        if missing := [name for name in required if not getattr(self, name)]:
            raise ValueError(f"Missing lake settings: {', '.join(missing)}")
        raw, processed = (root.rstrip("/") + "/" for root in (self.raw, self.processed))
        if raw.startswith(processed) or processed.startswith(raw):
            raise ValueError("The raw and processed zones must not overlap")

    @classmethod
    def under(cls, root: str, env: str = DEFAULT_ENV) -> Lake:
        """Create a `Lake` whose three zones are subdirectories of `root`."""
        return cls(
            safe_join_path(root, "raw"),
            safe_join_path(root, "processed"),
            safe_join_path(root, "control"),
            env,
        )

    def raw_path(self, *parts: str) -> str:
        return safe_join_path(self.raw, self.env, *parts)

    def processed_path(self, *parts: str) -> str:
        return safe_join_path(self.processed, self.env, *parts)

    def control_path(self, *parts: str) -> str:
        return safe_join_path(self.control, self.env, *parts)

    def quarantine_path(self, *parts: str) -> str:
        """Return the path for rejected input.

        Rejected input is unmasked, so it stays in the raw zone, outside the monitored prefix.
        """
        return safe_join_path(self.raw, "quarantine", self.env, *parts)
