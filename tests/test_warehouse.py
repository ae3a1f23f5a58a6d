import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import (
    SimulatedCrash,
    at,
    to_multiset,
    get_file_mtimes,
    day,
    create_df,
    make_kpi,
)
from tillhouse.schemas import STAGED_KPIS_SCHEMA, WAREHOUSE_KPIS_SCHEMA
from tillhouse.session import session_settings
from tillhouse.sinks.named_files import export_rows
from tillhouse.sinks.table import Table
from tillhouse.warehouse.loading import (
    NIGHTLY_KPIS,
    LoadReport,
    copy_into,
    load_history,
    load_nightly,
    merge_into,
    merge_stage,
)


def create_staged_df(spark, rows_by_file):
    rows = [
        {**row, "file_name": file_name, "row_no": row_no}
        for file_name, file_rows in rows_by_file.items()
        for row_no, row in enumerate(file_rows, 1)
    ]
    return create_df(spark, STAGED_KPIS_SCHEMA, rows)


def test_copy_matches_columns_by_name_and_loads_each_file_once(spark, table, tmp_path):
    stage_dir = tmp_path / "stage"
    warehouse = table("warehouse", WAREHOUSE_KPIS_SCHEMA)
    export_rows(
        create_staged_df(spark, {"a.parquet": [make_kpi(1, 1), make_kpi(1, 1)]}),
        str(stage_dir),
    )
    assert copy_into(str(stage_dir), warehouse) == 2
    reordered_columns = {
        "Units_Sold": pa.array([7], pa.int32()),
        "extra": ["x"],
        "SKU": [2],
        "DT": [day(2)],
    }
    pq.write_table(pa.table(reordered_columns), stage_dir / "restored.parquet")
    os.utime(stage_dir / "restored.parquet", (1e9, 1e9))

    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        assert copy_into(str(stage_dir), warehouse) == 1
    assert copy_into(str(stage_dir), warehouse) == 0

    assert to_multiset(
        warehouse.read(), "dt", "sku", "units_sold", "source_file"
    ) == to_multiset(
        2 * [(day(1), 1, 1, "a.parquet")] + [(day(2), 2, 7, "restored.parquet")]
    )
    history = to_multiset(load_history(warehouse).read(), "source_file", "row_count")
    assert history == to_multiset([("a.parquet", 2), ("restored.parquet", 1)])


def test_copy_recovers_from_partial_write_without_data_loss_or_duplicates(
    spark, table, tmp_path, monkeypatch
):
    stage_dir = str(tmp_path / "stage")
    warehouse = table("warehouse", WAREHOUSE_KPIS_SCHEMA)
    warehouse.replace(
        create_df(spark, WAREHOUSE_KPIS_SCHEMA, [make_kpi(1, 9, source_file="old")])
    )
    export_rows(
        create_staged_df(
            spark, {"old": [make_kpi(1, 8)], "new": [make_kpi(1, 1), make_kpi(2, 2)]}
        ),
        stage_dir,
    )
    original_append = Table.append

    def append_half_and_crash(self, df, **options):
        original_append(self, df.filter("sku = 1"), **options)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", append_half_and_crash)
        copy_into(stage_dir, warehouse)
    copy_into(stage_dir, warehouse)

    assert to_multiset(warehouse.read(), "sku", "source_file") == to_multiset(
        [(9, "old"), (1, "new"), (2, "new")]
    )


def test_merge_is_idempotent_and_preserves_other_partitions(spark, table):
    warehouse = table("warehouse", WAREHOUSE_KPIS_SCHEMA)
    existing_rows = [
        make_kpi(1, 1),
        make_kpi(2, 1, ingested_at=at(9)),
        make_kpi(2, None),
        make_kpi(2, None),
        make_kpi(2, 2),
    ]
    warehouse.replace(create_df(spark, WAREHOUSE_KPIS_SCHEMA, existing_rows))
    mtimes_before = get_file_mtimes(warehouse.location, f"dt={day(1)}/*.parquet")
    rows_by_file = {
        "a": [make_kpi(2, 1, 5, ingested_at=at(4)), make_kpi(2, None, 9)],
        "b": [make_kpi(2, 1), make_kpi(2, None, 6)],
    }

    for _ in range(2):
        merge_into(create_staged_df(spark, rows_by_file), warehouse)
        assert to_multiset(
            warehouse.read([day(2)]), "sku", "units_sold", "source_file"
        ) == to_multiset([(1, 5, "a"), (None, 6, "b"), (2, 1, None)])
    assert mtimes_before.items() < get_file_mtimes(warehouse.location).items()


def corrupt_files(directory, pattern):
    """Overwrite matching files with invalid Parquet so that any job reading them fails."""
    assert [path.write_bytes(b"not Parquet") for path in Path(directory).glob(pattern)]


def test_incremental_copy_does_not_read_previously_loaded_files(spark, table, tmp_path):
    stage_dir = str(tmp_path / "stage")
    warehouse = table("warehouse", WAREHOUSE_KPIS_SCHEMA)
    warehouse.replace(
        create_df(spark, WAREHOUSE_KPIS_SCHEMA, [make_kpi(1, 9, source_file="old")])
    )
    export_rows(create_staged_df(spark, {"first": [make_kpi(1, 1)]}), stage_dir)
    copy_into(stage_dir, warehouse)
    corrupt_files(warehouse.location, "dt=*/*.parquet")
    corrupt_files(stage_dir, "first")

    export_rows(
        create_staged_df(spark, {"old": [make_kpi(2, 8)], "second": [make_kpi(2, 2)]}),
        stage_dir,
    )

    assert copy_into(stage_dir, warehouse) == 1
    assert to_multiset(warehouse.read([day(2)]), "sku") == to_multiset([(2,)])


def test_second_merge_of_unchanged_stage_is_noop(spark, table, tmp_path):
    stage_dir = str(tmp_path / "stage")
    warehouse = table("warehouse", WAREHOUSE_KPIS_SCHEMA)
    export_rows(
        create_staged_df(spark, {"a": [make_kpi(1, 1), make_kpi(2, 1)]}), stage_dir
    )
    merge_stage(stage_dir, warehouse)
    mtimes_before = get_file_mtimes(warehouse.location)
    corrupt_files(stage_dir, "a")

    merge_stage(stage_dir, warehouse)

    assert (
        len(mtimes_before) == 2 and get_file_mtimes(warehouse.location) == mtimes_before
    )


def test_nightly_load_processes_each_file_once_and_ignores_stale_records(
    spark, table, tmp_path, monkeypatch
):
    stage_dir = str(tmp_path / "stage")
    warehouse = table("warehouse", NIGHTLY_KPIS)
    existing_rows = [
        make_kpi(1, 1, source_file="old"),
        make_kpi(2, 1, 5, ingested_at=at(9)),
        *2 * [make_kpi(2, None)],
    ]
    warehouse.replace(create_df(spark, NIGHTLY_KPIS, existing_rows))

    def stage_and_load(day_no, **rows_by_file):
        export_rows(create_staged_df(spark, rows_by_file), stage_dir)
        return load_nightly(stage_dir, warehouse, day(day_no))

    def simulate_crash(*_):
        raise SimulatedCrash

    assert stage_and_load(
        3, old=[make_kpi(1, 1, 99)], a=[make_kpi(2, 1, 6), make_kpi(2, None, 7)]
    ) == LoadReport(1, 2)
    corrupt_files(warehouse.location, f"dt={day(1)}/*.parquet")
    corrupt_files(stage_dir, "[ao]*")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "rewrite", simulate_crash)
        stage_and_load(4, b=[make_kpi(2, None, 8)])
    assert (stage_and_load(4), stage_and_load(5)) == (
        LoadReport(1, 1),
        LoadReport(0, 0),
    )

    assert to_multiset(
        warehouse.read([day(2)]), "sku", "units_sold", "source_file", "loaded_on"
    ) == to_multiset([(1, 5, None, None), (None, 8, "b", day(4))])
