"""Current versions, merges, keyed splits and experiment parameters on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from tabular_learn.functions.hashing import keyed_bucket
from tabular_learn.operators.versions import latest_versions
from tabular_learn.plans import experiments, sites
from tabular_learn.sources.bucketed import BucketedTable
from tabular_learn.sources.versioned import SnapshotTable
from tests.helpers import write_tables

T0 = dt.datetime(2026, 1, 1)


def test_latest_versions_keeps_newest_and_drops_copies(spark):
    rows = [(1, T0, "a"), (1, T0 + dt.timedelta(days=2), "c"), (1, T0 + dt.timedelta(days=1), "b"),
            (2, T0, "x"), (2, T0, "x")]
    df = spark.createDataFrame(rows, "site_id bigint, loaded_at timestamp, v string")
    got = sorted((r["site_id"], r["v"]) for r in latest_versions(df).collect())
    assert got == [(1, "c"), (2, "x")]


def test_merge_is_idempotent_and_ignores_older_rows(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), buckets=4)
    new = spark.createDataFrame([(1, T0 + dt.timedelta(days=5), "new")], "site_id bigint, loaded_at timestamp, v string")
    old = spark.createDataFrame([(1, T0, "old"), (2, T0, "two")], "site_id bigint, loaded_at timestamp, v string")
    assert table.read() is None and table.merge(new.limit(0)) is None
    assert [table.merge(batch) for batch in (new, old, old)] == [1, 2, 3]
    rows = lambda version=None: sorted((r["site_id"], r["v"]) for r in table.read(version).collect())
    assert rows() == [(1, "new"), (2, "two")] and rows(1) == [(1, "new")]


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), buckets=8)
    sites = spark.range(200).select(F.col("id").alias("site_id"), F.lit(T0).alias("loaded_at"), F.lit("a").alias("v"))
    table.merge(sites)
    before = table._folders()
    table.merge(sites.where("site_id = 7").withColumns({"loaded_at": F.lit(T0 + dt.timedelta(days=1)), "v": F.lit("b")}))
    after = table._folders()
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert table.read().count() == 200 and [r.site_id for r in table.read().where("v = 'b'").collect()] == [7]
    assert table.read(1).where("v = 'b'").isEmpty()


def test_snapshot_ignores_uncommitted_folder(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"))
    table.commit(spark.createDataFrame([(1,)], "a int"))
    (tmp_path / "t" / "v=000002").mkdir()  # a merge that died before its commit
    assert table.current_version() == 1
    assert table.commit(spark.createDataFrame([(2,)], "a int")) == 3


def test_keyed_bucket_matches_known_value_and_partitioning(spark):
    df = spark.createDataFrame([(17,)], "k bigint")
    assert df.select(keyed_bucket(F.col("k"))).first()[0] == 212329579 % 10000
    ids = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = ids.repartition(7).select("k", keyed_bucket(F.col("k")).alias("b"))
    b = ids.repartition(3, "k").select("k", keyed_bucket(F.col("k")).alias("b"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_params_resolution(spark):
    P = "array<struct<name:string,value:string>>"
    rows = [
        (1, " random   FOREST for classification ", [("numTrees", " 20 "), ("numTrees", "30"), ("numClasses", "3")]),
        (2, "Random Forest for Regression", [("numTrees", "")]),
        (3, "Naive Bayes for Classification", [("numClasses", "two"), ("maxDepth", "4")]),
        (4, "Deep Forest", []),
        (5, "Gradient Boosted Trees for Classification", [("seed", "7")]),
    ]
    df = spark.createDataFrame(rows, f"experiment_id bigint, algorithm string, params {P}")
    got = {r["experiment_id"]: r for r in experiments.resolve_params(df).collect()}
    assert got[1]["algorithm"] == "Random Forest for Classification" and got[1]["num_trees"] == 30
    assert got[1]["num_classes"] == 3 and got[1]["impurity"] == "gini" and got[1]["seed"] == 12345
    assert got[2]["num_trees"] is None and got[2]["impurity"] == "variance" and got[2]["num_classes"] is None
    assert got[3]["num_classes"] is None and got[3]["max_depth"] is None and got[3]["num_trees"] is None
    assert got[4]["algorithm"] is None and got[4]["num_classes"] is None
    assert got[5]["seed"] == 7 and got[5]["max_depth"] == 5 and got[5]["num_trees"] is None


def test_validation_reasons(spark):
    from tests.helpers import lines_df

    P = "array<struct<name:string,value:string>>"
    files = spark.createDataFrame(
        [(10, "/a", "train"), (11, "/b", "test"), (12, "/c", "train"), (13, "/d", "unlabeled"), (14, "/e", "train")],
        "file_id bigint, path string, kind string",
    ).withColumn("uploaded_at", F.lit(T0))
    lines = lines_df(spark, {
        10: "x\tclass\ty\n1\t0\t2\n3\t1\t4\n5\t1\t6",
        11: "X\tCLASS\tY\n1\t0\t2",
        12: "x\tclass\n1\tbad",
        13: "x\ty\n1\t2",
        14: "x\tclass\ty\n1\t2\t2",
    })
    rf = "Random Forest for Classification"
    reqs = [
        (1, 10, None, "class", rf, [("numTrees", "5")], None),
        (2, 10, 99, "class", rf, [], True),
        (3, 12, None, "class", rf, [], None),
        (4, 10, None, "CLASS", rf, [], None),
        (5, 10, 13, "class", rf, [], True),
        (6, 10, 13, "class", rf, [], False),
        (7, 10, None, "class", rf, [("numTrees", "0")], None),
        (8, 14, None, "class", rf, [], None),
        (9, 10, None, "class", "nope", [], None),
        (9, 10, None, "class", "nope", [], None),
        (10, 10, 11, " class ", "Linear model for Regression", [], None),
    ]
    exps = spark.createDataFrame(
        reqs, f"experiment_id bigint, train_file_id bigint, test_file_id bigint, label_name string, algorithm string, params {P}, test_labeled boolean"
    ).withColumn("submitted_at", F.lit(T0))
    base = write_tables(spark, {"tsv_files": files, "tsv_lines": lines, "experiments": exps})
    got = {r["experiment_id"]: r["reason"] for r in experiments.experiment_validation(spark, base).collect()}
    assert got == {1: None, 2: "missing_file", 3: "bad_file", 4: "unknown_label", 5: "width_mismatch",
                   6: None, 7: "bad_param", 8: "bad_label", 9: "unknown_algorithm", 10: None}
    rows = experiments.experiment_training_rows(spark, base).where("experiment_id = 1").collect()
    assert sorted((r["label"], tuple(r["features"])) for r in rows) == [(0.0, (1.0, 2.0)), (1.0, (3.0, 4.0)), (1.0, (5.0, 6.0))]
    test = experiments.experiment_test_rows(spark, base).where("experiment_id = 6").first()
    assert test["label"] is None and list(test["features"]) == [1.0, 2.0]
