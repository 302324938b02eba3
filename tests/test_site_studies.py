"""Validation across chromosomes and feature importance, against the forest's own trees."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tabular_learn.operators.features import SITE_FEATURES
from tabular_learn.operators.learners import fit
from tabular_learn.plans import site_models, site_studies, sites


def test_no_chromosome_is_on_both_sides(spark, sf0001):
    found = {r.fold: r for r in site_studies.chromosome_cross_validation(spark, sf0001).collect()}
    sizes = {}
    for r in sites.training_rows_view(spark, sf0001).groupBy("chrom").count().collect():
        fold = int(hashlib.md5(f"12345:{r.chrom}".encode()).hexdigest()[:8], 16) % 5
        sizes[fold] = sizes.get(fold, 0) + r["count"]
    assert {f: r.n_test for f, r in found.items()} == sizes
    assert all(r.n_train + r.n_test == sum(sizes.values()) for r in found.values())
    assert all(0 <= r.test_error <= 1 and 0 <= r.majority_error <= 1 for r in found.values())


def test_forest_is_no_worse_than_the_majority_on_unseen_chromosomes(spark, sf001):
    rows = [r for r in site_studies.chromosome_cross_validation(spark, sf001).collect() if r.n_test >= 1000]
    assert rows and all(r.test_error <= r.majority_error + 0.02 and r.auc >= 0.5 for r in rows)


def test_importance_is_each_trees_share_of_gain(spark, sf0001, tmp_path):
    found = {r.feature: r for r in site_studies.site_feature_importance(spark, sf0001).collect()}
    train = site_models.classification_split(spark, sf0001).where("side = 'train'")
    fit(train, site_models.FOREST, key_col="site_id").save(str(tmp_path / "forest"))
    nodes = {}
    for r in spark.read.parquet(str(tmp_path / "forest" / "data")).select("treeID", "nodeData.*").collect():
        nodes[r.treeID, r.id] = r
    gains = {}
    for (tree, _), r in nodes.items():
        if r.leftChild >= 0:
            weight = lambda n: sum(n.impurityStats) - sum(x * x for x in n.impurityStats) / sum(n.impurityStats)  # rows x Gini
            gain = weight(r) - weight(nodes[tree, r.leftChild]) - weight(nodes[tree, r.rightChild])
            gains.setdefault(tree, [0.0] * 9)[r.split.featureIndex] += gain
    shares = [sum(g[i] / sum(g) for g in gains.values()) / len(gains) for i in range(9)]
    assert {c: found[c].importance for c in SITE_FEATURES} == pytest.approx(dict(zip(SITE_FEATURES, shares)), abs=1e-9)
    assert [r.feature for r in sorted(found.values(), key=lambda r: r.rank)] == sorted(SITE_FEATURES, key=lambda c: -found[c].importance)


def test_one_chromosome_and_no_rows(spark, tmp_path):
    columns = {c: F.rand(1) for c in SITE_FEATURES}
    one = spark.range(40).select(F.col("id").alias("site_id"), F.lit("chr1").alias("chrom"), F.lit("2026-01-01").cast("timestamp").alias("loaded_at"), (F.col("id") % 2).cast("double").alias("conserved")).withColumns(columns)
    one.write.parquet(f"{tmp_path}/one/site_features.parquet")
    one.limit(0).write.parquet(f"{tmp_path}/none/site_features.parquet")
    (row,) = site_studies.chromosome_cross_validation(spark, f"{tmp_path}/one").collect()
    assert tuple(row)[1:] == (0, 40, None, None, None)
    assert site_studies.chromosome_cross_validation(spark, f"{tmp_path}/none").count() == 0
    assert {r.importance for r in site_studies.site_feature_importance(spark, f"{tmp_path}/none").collect()} == {0.0}
