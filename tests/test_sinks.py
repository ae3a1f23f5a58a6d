import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward import STAGED_FILES
from tests.rows import (
    SimulatedCrash,
    to_multiset,
    get_file_mtimes,
    day,
    create_df,
    make_kpi,
)
from tillhouse.functions.file_names import ROWS_PER_PART
from tillhouse.schemas import (
    CATALOG_LINES_SCHEMA,
    DATE,
    INT,
    STAGED_KPIS_SCHEMA,
    schema,
)
from tillhouse.scratch import (
    IterationCheckpointer,
    materialize,
    create_scratch_folder,
    stored,
)
from tillhouse.session import session_settings
from tillhouse.sinks.named_files import export_lines, export_rows
from tillhouse.sinks.table import Table, WriteResult
from tillhouse.sources.dataset import InputError, read_table
from tillhouse.sources.landed import read_numbered_lines
from tillhouse.sources.stage import read_stage

VALUES_SCHEMA = schema(dt=DATE, value=INT)


def test_replace_overwrites_only_given_partitions(spark, table):
    target = table("values", VALUES_SCHEMA)
    target.replace(
        create_df(
            spark, VALUES_SCHEMA, [(day(1), 1), (day(2), 2), (day(3), 3), (None, 4)]
        )
    )
    mtimes_before = get_file_mtimes(target.location, f"dt={day(1)}/*.parquet")

    result = target.replace(
        create_df(spark, VALUES_SCHEMA, [(day(2), 20), (day(2), 20)]), [day(3), None]
    )
    target.replace(create_df(spark, VALUES_SCHEMA, []))

    assert result == WriteResult(2, (day(2),))
    assert to_multiset(target.read()) == to_multiset(
        [(day(1), 1), (day(2), 20), (day(2), 20)]
    )
    assert (
        mtimes_before
        and mtimes_before.items() <= get_file_mtimes(target.location).items()
    )


def test_copy_in_writes_one_file_per_date_from_multiple_input_partitions(spark, table):
    target = table("values", VALUES_SCHEMA)
    df = spark.range(0, 60, 1, 6).selectExpr(
        f"DATE '{day(1)}' + int(id % 3) dt", "int(id) value"
    )

    target.copy_in(df)

    assert to_multiset(target.read()) == to_multiset(df)
    assert len(get_file_mtimes(target.location)) == 3


@pytest.mark.parametrize(
    "settings, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "snappy"}, "SNAPPY")],
)
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, table, settings, codec
):
    target = table("values", VALUES_SCHEMA)

    with session_settings(spark, settings):
        target.replace(create_df(spark, VALUES_SCHEMA, [(day(1), 1)]))

    (file_name,) = get_file_mtimes(target.location)
    assert (
        pq.read_metadata(Path(target.location, file_name))
        .row_group(0)
        .column(0)
        .compression
        == codec
    )


def test_existing_and_new_partitions_are_registered_in_catalog(spark, table):
    table("it's named", VALUES_SCHEMA).replace(
        create_df(spark, VALUES_SCHEMA, [(day(1), 1)])
    )
    target = table("it's named", VALUES_SCHEMA, name="named_values")
    target.replace(create_df(spark, VALUES_SCHEMA, [(day(2), 2)]))
    assert spark.table("named_values").count() == 2

    target.replace(create_df(spark, VALUES_SCHEMA, [(day(2), 20), (None, 3)]))

    result_df = read_table(spark, "table:named_values", VALUES_SCHEMA)
    assert to_multiset(result_df) == to_multiset([(day(1), 1), (day(2), 20), (None, 3)])


def test_replace_on_existing_catalog_table_preserves_other_partitions(spark, tmp_path):
    spark.sql(
        "CREATE TABLE existing_values (Value SMALLINT, dt DATE) USING parquet "
        f"PARTITIONED BY (dt) LOCATION '{tmp_path}/a folder'"
    )
    spark.sql(
        "INSERT INTO existing_values VALUES (1, DATE '2025-12-01'), (2, DATE '2025-12-02')"
    )

    target = Table.at(spark, "table:existing_values", VALUES_SCHEMA)
    target.replace(create_df(spark, VALUES_SCHEMA, [(day(2), 20), (day(3), 30)]))

    assert to_multiset(spark.table("existing_values")) == to_multiset(
        [(1, day(1)), (20, day(2)), (30, day(3))]
    )
    with pytest.raises(InputError, match="must be a Parquet table of"):
        Table.at(spark, "table:existing_values", STAGED_KPIS_SCHEMA)


def test_missing_catalog_table_is_created(spark):
    Table.at(spark, "table:new_values", VALUES_SCHEMA).append(
        create_df(spark, VALUES_SCHEMA, [(day(1), 1)])
    )

    assert to_multiset(spark.table("new_values"), "dt", "value") == to_multiset(
        [(day(1), 1)]
    )


def test_prepare_recovers_interrupted_partition_swap_exactly_once(
    spark, table, monkeypatch
):
    target = table("values", VALUES_SCHEMA)
    target.replace(
        create_df(spark, VALUES_SCHEMA, [(day(1), 1), (day(2), 2), (day(3), 3)])
    )

    def delete_partition_and_crash(*_):
        shutil.rmtree(Path(target.location, f"dt={day(1)}"))
        raise SimulatedCrash

    def transform(df):
        return df.filter("value = 1").withColumn("value", F.col("value") + 10)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_write", delete_partition_and_crash)
        target.rewrite([day(1), day(2)], transform)
    target.prepare()
    assert to_multiset(target.read()) == to_multiset([(day(1), 11), (day(3), 3)])

    target.replace(create_df(spark, VALUES_SCHEMA, [(day(1), 5)]))
    target.prepare()
    assert to_multiset(target.read()) == to_multiset([(day(1), 5), (day(3), 3)])


def test_append_does_not_commit_temporary_files_from_killed_job(spark, table):
    target = table("values", VALUES_SCHEMA)
    stale_task_dir = f"{target.location}/_temporary/0/task_202501010000_0001_m_000000"
    create_df(spark, VALUES_SCHEMA, [(day(1), 99)]).write.partitionBy("dt").parquet(
        stale_task_dir
    )

    target.append(create_df(spark, VALUES_SCHEMA, [(day(1), 1)]))

    assert to_multiset(target.read()) == to_multiset([(day(1), 1)])


def test_export_round_trips_file_names_without_path_traversal(spark, tmp_path):
    stage_dir = tmp_path / "a stage+%é"
    rows = [
        make_kpi(units=units, file_name=name, row_no=row_no)
        for units, name in enumerate(
            [*STAGED_FILES, "kpis/2025-12-01/export-0.parquet"]
        )
        for row_no in (2, 1, ROWS_PER_PART + 1)
    ]
    staged_df = create_df(spark, STAGED_KPIS_SCHEMA, rows)

    export_rows(staged_df, str(stage_dir))

    assert to_multiset(read_stage(spark, str(stage_dir))) == to_multiset(staged_df)
    assert list(tmp_path.iterdir()) == [stage_dir]
    assert (stage_dir / "kpis/2025-12-01/export-0.parquet").is_file()


def test_export_lines_round_trips_text_and_line_numbers(spark, tmp_path):
    text_by_line_no = {
        1: "first",
        2: "",
        3: " with\ra return ",
        4: "",
        2 * ROWS_PER_PART + 1: "far",
    }
    lines_df = create_df(
        spark,
        CATALOG_LINES_SCHEMA,
        [("dt=x/a b.jsonl", *line) for line in text_by_line_no.items()],
    )
    temp_file_df = create_df(
        spark, CATALOG_LINES_SCHEMA, [("a.jsonl.tmp", 1, "unfinished")]
    )

    export_lines(lines_df.union(temp_file_df), str(tmp_path))

    assert to_multiset(read_numbered_lines(spark, str(tmp_path))) == to_multiset(
        lines_df
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {i * 7919 % 5000}" for i in range(5000)]
    (tmp_path / "long.jsonl").write_text("\n".join(lines))

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        actual = to_multiset(
            read_numbered_lines(spark, str(tmp_path)), "line_no", "raw_line"
        )

    assert actual == to_multiset(enumerate(lines, 1))


def test_checkpointer_keeps_only_latest_iteration_and_stored_cleans_up_on_exit(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    second_df = checkpointer.store(first_df.filter("id > 0"))
    with stored(second_df) as third_df:
        assert third_df.count() == 2

    paths = [
        df.inputFiles()[0].removeprefix("file:")
        for df in (first_df, second_df, third_df)
    ]
    assert [Path(path).exists() for path in paths] == [False, True, False]


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()

    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "step")
