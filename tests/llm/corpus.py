"""Small test corpora and brute-force reference helpers. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, combinations, product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakewarden.llm.tables import SCHEMAS
from lakewarden.sources.tables import create_single_partition_df

SYLLABLES = "ka lo mi ne pu ra si to vé wu".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3, 4) for parts in product(SYLLABLES, repeat=size)
]
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "rejected",
        "leaks",
        "spans",
        "licenses",
        "kept",
        "removed",
        "shard",
        "slot",
        "row",
    ),
    *(
        "document",
        "fingerprint",
        "component_id",
        "count",
        "rank",
        "size",
        "_block",
        "a.b`c",
    ),
)


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=num_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (`doc_id`, `text`) rows with nulls, blanks, very long text, and duplicate rows and IDs."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 80)
    return [
        *(
            (9001, None),
            (9002, ""),
            (9003, " \t\r\n"),
            (None, None),
            (9004, "😀 \x00 漢字 İß"),
        ),
        *(
            (9005, duplicate_text),
            (9005, duplicate_text),
            (9006, generate_text(rng, 70)),
            (9006, generate_text(rng, 70)),
        ),
        *(
            (None, generate_text(rng, 60)),
            (None, generate_text(rng, 60)),
            (-7, generate_text(rng, 1)),
        ),
        *((9007, generate_text(rng, 70_000)), (9008, "x" * 100_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents table from (`doc_id`, `text`, `lang`) rows, adding `CONFLICTING_COLUMNS`."""
    columns = "doc_id", "text", "lang"
    df = create_single_partition_df(
        spark, [dict(zip(columns, row)) for row in rows], SCHEMAS["documents"]
    )
    extra_columns = (
        f"'extra' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS
    )
    return df.selectExpr("*", *extra_columns).repartition(3)


def write_corpus(spark: SparkSession, folder: Path, **tables: DataFrame) -> str:
    """Write all corpus tables to `folder`, using an empty table for any not provided."""
    for name, schema in SCHEMAS.items():
        tables.get(name, create_single_partition_df(spark, [], schema)).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def find_connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return each node's connected component, computed by brute force over all pairs."""
    components = [{node} for node in range(num_nodes)]
    for left, right in combinations(range(num_nodes), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    return components


def get_min_id(ids: Sequence[int | None], members: Iterable[int]) -> int | None:
    return min(
        (ids[member] for member in members if ids[member] is not None), default=None
    )
