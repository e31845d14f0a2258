from pathlib import Path
from types import SimpleNamespace

import pytest
from shoptrail.sources.workspace import (
    materialize,
    get_shared_folder,
    create_work_path,
    working_scope,
)


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int").coalesce(1)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_working_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3), "kept")
    with working_scope(spark):
        scoped_path = create_work_path(spark, "scoped")
        spark.range(3).write.parquet(scoped_path)
        assert Path(scoped_path.removeprefix("file:")).exists()
    assert not Path(scoped_path.removeprefix("file:")).exists()
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"
