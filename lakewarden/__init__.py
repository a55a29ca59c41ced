"""Governed two-zone data-lake pipelines for insurance and drug-safety records, on PySpark."""

from lakewarden.lake import Lake, Run
from lakewarden.session import build_session

__all__ = ["Lake", "Run", "build_session"]
