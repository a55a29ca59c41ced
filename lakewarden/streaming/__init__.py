"""Structured Streaming jobs.

Late and duplicate records are common in these feeds and none may be dropped, so no job uses a
watermark. State that must be retained indefinitely is stored in Parquet tables rather than in the
executors' state store.
"""
