"""Shared-folder helpers used by every job that writes."""

from waterbalance.session import materialize, new_work_dir, path_exists, shared_dir, stage


def test_shared_dir_is_the_checkpoint_folder(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_work_dirs_are_fresh(spark):
    first, second = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert first != second
    assert first.startswith(shared_dir(spark))
    assert not path_exists(spark, first)


def test_stage_and_materialize_keep_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    staged = stage(df, "rows")
    assert sorted(staged.collect(), key=str) == sorted(df.collect(), key=str)
    assert staged.schema == df.schema
    assert sorted(materialize(df).collect(), key=str) == sorted(df.collect(), key=str)
