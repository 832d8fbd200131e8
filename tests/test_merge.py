import os
import tempfile

from paddock.operators.merge import merge_by_key, read_keyed, write_keyed


def _files(path):
    out = {}
    for d, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(d, f)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_merge_replaces_inserts_and_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="paddock-merge-"), "t")
    write_keyed(spark.createDataFrame([(i, f"v{i}") for i in range(100)], "id BIGINT, v STRING"), path, "id", 8)
    batch = spark.createDataFrame([(5, "new"), (5, "new"), (500, "ins")], "id BIGINT, v STRING")
    before = _files(path)
    merge_by_key(spark, path, batch, "id")
    first = sorted(map(tuple, read_keyed(spark, path).collect()))
    assert len(first) == 101 and (5, "new") in first and (500, "ins") in first and (6, "v6") in first
    after = _files(path)
    touched = {r[0] for r in spark.read.parquet(path).where("id IN (5, 500)").select("key_bucket_of_8").collect()}
    others = {p: t for p, t in before.items() if not any(f"key_bucket_of_8={b}/" in p for b in touched)}
    assert others and all(after.get(p) == t for p, t in others.items())
    merge_by_key(spark, path, batch, "id")
    assert sorted(map(tuple, read_keyed(spark, path).collect())) == first


def test_merge_reads_the_bucket_count_from_the_table(spark, tmp_path):
    path = str(tmp_path / "keyed")
    write_keyed(spark.range(500).selectExpr("id", "'old' AS v"), path, "id", 5)
    merge_by_key(spark, path, spark.range(100, 600).selectExpr("id", "'new' AS v"), "id")
    rows = {r.id: r.v for r in read_keyed(spark, path).collect()}
    assert read_keyed(spark, path).count() == len(rows) == 600
    assert rows[99] == "old" and rows[100] == rows[599] == "new"
    assert len(list(tmp_path.glob("keyed/*/*.parquet"))) == 5
