"""Work folders live under the session's shared checkpoint folder."""

from viewpulse.session import shared_dir, work_dir


def test_work_dirs_are_new_and_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)
    assert spark.sparkContext.getCheckpointDir()
