from podium.__main__ import parse_param


def test_parameters_are_typed():
    assert parse_param("speaker_id=7") == ("speaker_id", 7)
    assert parse_param("ids=[1,2]") == ("ids", [1, 2])
    assert parse_param("as_of=2025-06-09 09:00:00") == ("as_of", "2025-06-09 09:00:00")


def test_cli_writes_a_job_result(spark, data_root, scratch):
    from podium.__main__ import main
    out = f"{scratch}/top"
    main(["top_sessions", "--tables", f"{data_root}/sf0.001", "--param", "n=3", "--output", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
