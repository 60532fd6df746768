from podium.session import checkpoint_root, fresh_work_dir


def test_checkpoint_root_follows_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = checkpoint_root(spark)
    if configured:
        assert root == configured.rstrip("/")
    else:
        assert root == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_work_folders_are_fresh_and_below_the_root(spark):
    a, b = fresh_work_dir(spark, "job"), fresh_work_dir(spark, "job")
    root = checkpoint_root(spark)
    assert a != b and a.startswith(root + "/podium/job-") and b.startswith(root + "/podium/job-")
