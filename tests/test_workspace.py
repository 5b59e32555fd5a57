"""Work folders."""

from __future__ import annotations

from tableload import workspace


def test_folders_live_under_the_checkpoint_root(spark):
    root = workspace.checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = workspace.new_folder(spark, "x"), workspace.new_folder(spark, "x")
    assert a != b and a.startswith(root + "/x-") and b.startswith(root + "/x-")
    assert workspace.unique_name("t") != workspace.unique_name("t")
