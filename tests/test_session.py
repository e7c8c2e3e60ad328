"""The shared folder comes from the session; scratch tables keep their rows."""

from __future__ import annotations

from ledgerlens.session import checkpoint_root, materialize, work_folder
from tests.compare import assert_same_rows


def test_shared_folder_is_the_session_checkpoint_folder(spark):
    assert checkpoint_root(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_work_folders_are_unique_and_below_the_shared_folder(spark):
    a, b = work_folder(spark, "x"), work_folder(spark, "x")
    assert a != b and a.startswith(checkpoint_root(spark) + "/x/")


def test_materialize_keeps_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "n long, s string")
    assert_same_rows(materialize(df).collect(), df.collect())
