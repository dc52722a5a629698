"""Small guarantees of the session helpers and table readers."""

from reviewlens.session import shared_dir, work_dir


def test_work_dirs_are_fresh_and_shared(spark):
    base = shared_dir(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)
