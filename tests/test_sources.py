from pathlib import Path
from unittest import mock

import pytest
from creaseline.sources.catalog import Namespace
from creaseline.sources.scratch import (
    CHECKPOINT_SETTING,
    cached,
    materialize,
    get_checkpoint_dir,
)
from tests.support.compare import assert_rows, get_file_mtimes
from tests.support.rows import matches

SEASONS = ["2016", "2020/21", "", None]


def test_namespace_supports_catalog_qualified_names(spark, tmp_path):
    namespace = Namespace(
        spark, "spark_catalog.named_in_full", str(tmp_path / "with space")
    )
    namespace.replace("numbers", spark.range(3))
    assert spark.table("spark_catalog.named_in_full.numbers").count() == 3
    assert get_file_mtimes(str(tmp_path / "with space" / "numbers"))


def test_namespace_rejects_invalid_identifier(spark):
    with pytest.raises(ValueError):
        Namespace(spark, "two words")


def test_table_without_success_marker_is_treated_as_missing(spark, namespace):
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(3).write.options(**no_marker_options).parquet(
        namespace.folder("numbers")
    )
    with pytest.raises(LookupError):
        namespace.read("numbers")
    assert namespace.publish("numbers", spark.range(5)).count() == 5


def test_append_ignores_uncommitted_output_from_killed_job(spark, namespace):
    namespace.append("numbers", spark.range(2))
    spark.range(2, 4).write.parquet(
        namespace.folder("numbers/_temporary/0/task_killed")
    )
    namespace.append("numbers", spark.range(2, 4))
    assert_rows(namespace.read("numbers"), "id", [(0,), (1,), (2,), (3,)])


def test_truncated_json_metadata_is_treated_as_missing(namespace):
    namespace.note("whole").write({"season": "été"})
    truncated_file = namespace.note("cut_off")
    Path(truncated_file.path.removeprefix("file:")).write_text('{"sea')
    assert namespace.note("whole").read() == {"season": "été"}
    assert truncated_file.read() is None


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_must_be_configured_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_spark)


def test_cached_unpersists_dataframe_on_exception(spark):
    df = spark.range(17)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory
