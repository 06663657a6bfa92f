"""Stored intermediates go under the session's checkpoint folder, one new folder per run."""

from cardspend.session import checkpoint_root, scratch_folder


def test_scratch_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    a, b = scratch_folder(spark, "x"), scratch_folder(spark, "x")
    assert a != b and a.startswith(f"{root}/cardspend/x-") and b.startswith(f"{root}/cardspend/x-")
