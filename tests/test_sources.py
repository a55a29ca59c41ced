from __future__ import annotations

import io
import uuid
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakewarden import Lake
from lakewarden.schemas import DRUGS
from lakewarden.sources import objects, storage
from lakewarden.sources import parquet_bytes as opening
from lakewarden.sources.folders import find_objects, split_objects, list_objects
from tests.odd_tables import parquet_bytes
from tests.support import assert_rows_equal, create_df


def create_raw_objects_df(spark, *tables: pa.Table):
    rows = [
        {
            "object_key": f"dev/pharma/drugs/{i}.parquet",
            "file_bytes": parquet_bytes(table),
        }
        for i, table in enumerate(tables)
    ]
    return create_df(spark, "raw_objects", rows)


@pytest.fixture
def embedded_database(spark):
    """Yield the JDBC URL and a connection for an in-memory Derby database in the test JVM."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    yield url, connection
    connection.close()


@pytest.mark.parametrize(
    "raw, processed", [("", "/b"), ("/a", "/a/"), ("/a", "/a/processed")]
)
def test_rejects_empty_or_overlapping_zone_paths(raw, processed):
    with pytest.raises(ValueError):
        Lake(raw, processed, "/control")


@pytest.mark.parametrize("part", ["", "..", "a/../..", "/a"])
def test_rejects_path_traversal_and_empty_segments(lake, part):
    with pytest.raises(ValueError):
        lake.processed_path("insurance", part)


def test_scratch_dir_uses_checkpoint_dir_and_requires_it_on_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert Path(storage.create_scratch_dir(spark)).parent == tmp_path
    monkeypatch.setattr(spark.conf, "get", {}.get)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.create_scratch_dir(spark)


def test_cleans_up_intermediate_tables_after_materializing_result(spark):
    input_df = storage.materialize(spark.range(3))
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(
            storage.materialize_and_clean_up(lambda: input_df.filter("id > 0"))
        )
        return intermediate_dfs[0].filter("id < 2")

    assert_rows_equal(storage.materialize_and_clean_up(build_result), [(1,)])
    assert [
        storage.exists(spark, df.inputFiles()[0])
        for df in (input_df, *intermediate_dfs)
    ] == [True, False]


def test_read_errors_are_isolated_per_file(spark, tmp_path):
    valid_bytes = parquet_bytes(pa.table({"a": list(range(50))}))
    # Simulate data corruption while leaving the Parquet footer intact.
    contents = {
        "sound": valid_bytes,
        "damaged": valid_bytes[:4] + b"\xff" * 40 + valid_bytes[44:],
        "vanished": valid_bytes,
    }
    for key, content in contents.items():
        (tmp_path / key).write_bytes(content)
    keys = [*contents, "missing", "x" * 300, "sound/below"]
    objects_df = find_objects(
        str(tmp_path), None, spark.createDataFrame(zip(keys), ["object_key"])
    )
    (tmp_path / "vanished").unlink()
    assert_rows_equal(
        objects.profile_objects(objects_df).selectExpr(
            "object_key", "row_count", "read_error <> ''"
        ),
        [("sound", 50, None), ("damaged", None, True), ("vanished", None, True)],
    )


def test_storage_error_is_not_treated_as_file_corruption():
    class FailingFile(io.BytesIO):
        size = None

        def read(self, size=None):
            raise OSError("made-up loss of the connection")

    file = opening._StoredFile(FailingFile(parquet_bytes(pa.table({"a": [1]}))))
    reader = opening._SplitReader(
        lambda: pa.PythonFile(file, "r"), {"table_name": "a"}, None
    )
    with pytest.raises(RuntimeError, match="made-up"):
        reader.check()


def test_snapshot_is_listed_as_one_object_and_decoded_in_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lakewarden.sources.folders.PIECE_BYTES", 2000)
    monkeypatch.setattr(opening, "BUFFER_BYTES", 512)
    codes = pa.table({"ndc_code": list(map(str, range(1000)))})
    snapshots = {
        "sound": [codes, codes.slice(0, 0), codes.slice(0, 5)],
        "mixed": [codes, codes.rename_columns(["code"])],
        "uncommitted": [codes],
    }
    keys = {name: f"dev/pharma/drugs/{name}.parquet" for name in snapshots}
    for name, parts in snapshots.items():
        (tmp_path / keys[name]).mkdir(parents=True)
        for i, part in enumerate(parts):
            pq.write_table(part, tmp_path / keys[name] / f"part-{i}", row_group_size=70)
        if name != "uncommitted":
            (tmp_path / keys[name] / "_SUCCESS").touch()
    objects_df = list_objects(spark, str(tmp_path), "dev")
    assert_rows_equal(
        objects.profile_objects(objects_df).select("object_key", "row_count"),
        [
            (keys["sound"], 1005),
            (keys["mixed"], None),
            (keys["uncommitted"] + "/part-0", 1000),
        ],
    )
    valid_df = objects_df.filter(f"object_key = '{keys['sound']}'")
    assert split_objects(valid_df).count() > 5
    typed_df = objects.extract_typed_rows(
        objects.decode_as_text(valid_df, ["ndc_code"]), DRUGS
    )
    ordered_codes = [row.ndc_code for row in typed_df.orderBy("row_pos").collect()]
    assert ordered_codes == list(map(str, [*range(1000), *range(5)]))
    assert_rows_equal(
        objects.count_text_values(valid_df).groupBy("file_rows").sum("occurrences"),
        [(1005, 1005)],
    )


def test_casts_drifted_types_and_reports_cast_failures(spark):
    noon_utc = datetime(2024, 1, 5, 13, tzinfo=timezone(timedelta(hours=1)))
    columns = {
        "ndc_code": pa.array([7, None]),
        "drug_name": pa.array(["Cy", "Cy"]).dictionary_encode(),
        "manufacturer": pa.nulls(2),
        "approval_date": pa.array(["2024-01-05", "soon"], pa.large_string()),
        "created_at": pa.array([noon_utc, None], pa.timestamp("ns", "+01:00")),
        "status": pa.array([b"active", None]),
        "photo": pa.array([b"\xff\x00", None]),
    }
    decoded_df = objects.decode_as_text(
        create_raw_objects_df(spark, pa.table(columns)), DRUGS.columns
    )
    first, second = (
        objects.extract_typed_rows(decoded_df, DRUGS).orderBy("row_pos").collect()
    )
    approval_date = date(2024, 1, 5)
    created_at = datetime(2024, 1, 5, 12)
    assert first[3:] == ("7", "Cy", None, None, approval_date, "active", created_at)
    assert second[3:] == (None, "Cy", *[None] * 5)
    cast_failures_df = objects.unfit_values(decoded_df, DRUGS).drop("object_key")
    assert_rows_equal(cast_failures_df, [(1, "approval_date", "soon")])


def test_multi_chunk_file_preserves_all_rows_in_order(spark, monkeypatch):
    monkeypatch.setattr("lakewarden.sources.parquet_bytes.CHUNK_ROWS", 7)
    objects_df = create_raw_objects_df(
        spark, *(pa.table({"ndc_code": list(map(str, range(n)))}) for n in (3, 30))
    )
    decoded_df = objects.decode_as_text(objects_df, ["ndc_code"])
    expected = [
        (row_pos, str(row_pos)) for num_rows in (3, 30) for row_pos in range(num_rows)
    ]
    assert_rows_equal(
        objects.extract_typed_rows(decoded_df, DRUGS).select("row_pos", "ndc_code"),
        expected,
    )
    counts_df = (
        objects.count_text_values(objects_df).groupBy("file_rows").sum("occurrences")
    )
    assert_rows_equal(counts_df, [(3, 3), (30, 30)])


def test_invalid_utf8_or_duplicate_columns_make_file_unreadable(spark):
    # Synthetic bytes that are not valid UTF-8.
    invalid_utf8 = pa.table({"drug_name": pa.array([b"\xff"]).view(pa.string())})
    duplicate_columns = pa.table([[1], [2]], names=["a", "a"])
    profiles_df = objects.profile_objects(
        create_raw_objects_df(spark, invalid_utf8, duplicate_columns)
    )
    assert_rows_equal(
        profiles_df.selectExpr("row_count", "read_error <> ''"), [(None, True)] * 2
    )


@pytest.fixture
def zone(tmp_path) -> tuple[str, dict[str, bytes]]:
    root = tmp_path / "my zone"
    valid_bytes = parquet_bytes(pa.table({"a": [1, 2]}))
    files = {
        "dev/a/b/2024/01/02/030405/b.parquet/1 +%20é.parquet": valid_bytes,
        "dev/empty.parquet": b"",
        "dev/a/_SUCCESS": b"",
        "prod/a.parquet": valid_bytes,
        "../outside.parquet": valid_bytes,
    }
    for key, content in (
        files | {"dev/a/_temporary/0/part.parquet": valid_bytes}
    ).items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(content)
    return str(root), files


def test_listing_includes_empty_and_hidden_files_but_excludes_uncommitted(spark, zone):
    root, files = zone
    objects_df = list_objects(spark, root, "dev").select("object_key", "size_bytes")
    assert_rows_equal(
        objects_df,
        [(key, len(data)) for key, data in files.items() if key.startswith("dev/")],
    )
    assert list_objects(spark, root, "tst").isEmpty()


def test_object_lookup_is_restricted_to_zone(spark, zone):
    root, (valid_key, *_) = zone
    keys = [
        valid_key,
        valid_key,
        "dev/empty.parquet",
        "dev/a",
        "dev/gone",
        "dev/../../outside.parquet",
    ]
    lookup_keys = [*(("raw", key) for key in keys), ("other", "prod/a.parquet")]
    objects_df = find_objects(
        root, "raw", spark.createDataFrame(lookup_keys, ["bucket_name", "object_key"])
    )
    profiles_df = objects.profile_objects(objects_df).selectExpr(
        "object_key", "row_count", "read_error <> ''"
    )
    assert_rows_equal(
        profiles_df, [(valid_key, 2, None), ("dev/empty.parquet", None, True)]
    )
