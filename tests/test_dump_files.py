"""Reading raw dump files in splits."""

from tessera.sources.corpus import read_dump


def test_texts_are_not_shuffled(spark, tmp_path):
    lines = [f"url{i}\ttitle\t" + "word " * (i % 50) for i in range(4000)]
    for name in ("one", "two"):
        (tmp_path / f"{name}.txt").write_text("\n".join(lines))
    limits = {"spark.sql.files.maxPartitionBytes": "60000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in limits}
    try:
        for key, value in limits.items():
            spark.conf.set(key, value)
        found = read_dump(spark, str(tmp_path))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert not any("Exchange" in line and "value" in line for line in plan.splitlines()) and "SortMergeJoin" not in plan
        rows = found.collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted((r.shard[-7:], r.line_no, r.value) for r in rows) == sorted((f"{n}.txt", i, v) for n in ("one", "two") for i, v in enumerate(lines))
