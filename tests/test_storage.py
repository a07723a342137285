from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskframe.plans.publishing import append_new_loans
from riskframe.sources import warehouse as warehouse_module
from riskframe.sources.files import OwnedFolder
from riskframe.sources.scratch import materialize, shared_root, working_tables
from riskframe.sources.tables import create_local_df
from riskframe.sources.warehouse import Batch, Warehouse
from tests.helpers import column


def test_replace_supports_query_on_target_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    warehouse.replace(
        "numbers", warehouse.read("numbers").select(F.col("id").cast("string"))
    )
    assert column(Warehouse(spark, str(warehouse.root)).read("numbers"), "id") == [
        "0",
        "1",
        "2",
    ]


def test_uncommitted_write_is_not_visible(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(InterruptedError), warehouse.new_version(
        "numbers"
    ) as version_dir:
        spark.range(100).write.mode("append").parquet(str(version_dir))
        raise InterruptedError
    assert warehouse.read("numbers").count() == 3
    warehouse.replace("numbers", spark.range(4))
    assert warehouse.read("numbers").count() == 4


def test_read_rejects_missing_tables_and_unsafe_names(warehouse):
    with pytest.raises(FileNotFoundError, match="no table 'absent'"):
        warehouse.read("absent")
    with pytest.raises(ValueError, match="not a valid name"):
        warehouse.read("../elsewhere")


def test_retention_removes_only_unused_versions_from_current_run(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).replace("numbers", spark.range(1))
    warehouse = Warehouse(spark, str(tmp_path), retention=timedelta(0))
    for write in (warehouse.replace, warehouse.replace, warehouse.append):
        write("numbers", spark.range(1))
    assert sorted(
        int(version_dir.name[1:]) for version_dir in (tmp_path / "numbers").iterdir()
    ) == [1, 3, 4]


def test_snapshot_remains_readable_after_repeated_overwrites(spark, warehouse):
    snapshot_df = warehouse.replace("numbers", spark.range(3))
    for _ in range(8):
        warehouse.replace("numbers", spark.range(1))
    assert snapshot_df.count() == 3


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_batch_appends_are_idempotent_per_writer(spark, warehouse):
    for value, batch in enumerate(
        [("old", 0), ("old", 0), ("new", 0), ("old", 0), ("old", 1)]
    ):
        warehouse.append("numbers", spark.range(value, value + 1), Batch(*batch))
    assert column(warehouse.read("numbers"), "id") == [0, 2, 4]


def test_append_after_replace_excludes_earlier_batches(spark, warehouse):
    warehouse.append("numbers", spark.range(0, 1), Batch("stream", 0))
    warehouse.replace("numbers", spark.range(1, 2))
    warehouse.append("numbers", spark.range(2, 3), Batch("stream", 1))
    assert column(warehouse.read("numbers"), "id") == [1, 2]


def get_input_folders(df) -> set:
    return {Path(file).parent for file in df.inputFiles()}


def test_appends_support_automatic_and_manual_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "APPENDS_PER_MERGE", 3)
    base_dirs = get_input_folders(warehouse.replace("numbers", spark.range(1)))
    for batch_id in range(1, 14):
        warehouse.append(
            "numbers", spark.range(batch_id, batch_id + 1), Batch("stream", batch_id)
        )
    assert column(warehouse.read("numbers"), "id") == list(range(14))
    assert (
        base_dirs < get_input_folders(warehouse.read("numbers"))
        and len(get_input_folders(warehouse.read("numbers"))) == 4
    )

    assert len(warehouse.compact("numbers").inputFiles()) == 1
    warehouse.append("numbers", spark.range(5), Batch("stream", 13))
    assert column(warehouse.read("numbers"), "id") == list(range(14))


def test_upsert_rewrites_only_affected_buckets(spark, warehouse, monkeypatch):
    expected = {}

    def upsert_and_verify(updates: dict) -> set:
        expected.update(updates)
        warehouse.upsert(
            "latest",
            create_local_df(spark, updates.items(), "key string, n int"),
            ["key"],
        )
        assert sorted(warehouse.read("latest").collect(), key=str) == sorted(
            expected.items(), key=str
        )
        return get_input_folders(warehouse.read("latest"))

    assert upsert_and_verify({}) == set()
    initial_dirs = upsert_and_verify({None: 0} | {str(key): 0 for key in range(200)})
    assert (
        len(initial_dirs) == 16
        and len(upsert_and_verify({None: 1}) - initial_dirs) == 1
    )
    monkeypatch.setattr(warehouse_module, "MAX_BUCKET_BYTES", 600)
    assert len(upsert_and_verify({"7": 2, "new": 2})) == 32


@pytest.mark.parametrize("database", [None, "default"])
def test_tables_can_be_queried_by_name(spark, tmp_path, database):
    warehouse = Warehouse(spark, str(tmp_path), database)
    name = f"numbers_in_{database}"
    warehouse.replace(name, spark.range(3))
    warehouse.replace(name, spark.range(2).toDF("n"))
    assert spark.sql(f"SELECT sum(n) FROM {name}").first()[0] == 1
    warehouse.append(name, spark.range(5, 6).toDF("n"))
    assert spark.sql(f"SELECT sum(n) FROM {name}").first()[0] == 6
    warehouse.upsert(name, spark.range(4).toDF("n"), ["n"])
    assert sorted(spark.sql(f"SELECT * FROM {name}").collect()) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (5,),
    ]


def test_append_new_loans_is_idempotent(spark, warehouse):
    warehouse.replace("loans", spark.range(3))
    for _ in range(2):
        append_new_loans(warehouse, "loans", spark.range(2, 5))
    assert column(warehouse.read("loans"), "id") == [0, 1, 2, 3, 4]


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as store:
        (file,) = store(spark.range(1).coalesce(1)).inputFiles()
        assert Path(file.removeprefix("file:")).exists()
    assert not Path(file.removeprefix("file:")).exists()


def test_materialize_writes_to_configured_scratch_directory(spark):
    (file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert Path(file.removeprefix("file:")).is_relative_to(
        shared_root(spark).removeprefix("file:")
    )


def test_shared_root_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
