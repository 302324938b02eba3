"""Learners on the site table: quality floors, repeatability and the closed-form fits."""

import math

import pytest
from pyspark.sql import functions as F

from tabular_learn.operators.learners import Settings, fit, predict
from tabular_learn.plans import experiments, site_models


def _error_and_baseline(spark, sf, scored):
    split = site_models.classification_split(spark, sf)
    train = split.where("side = 'train'")
    majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    test = scored.agg(
        F.count("*").alias("n"),
        F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("err"),
        F.avg((F.col("label") != F.lit(majority)).cast("double")).alias("base"),
    ).first()
    return test["n"], test["err"], test["base"]


@pytest.mark.parametrize("job", [site_models.rf_classifier_sites, site_models.gbt_classifier_sites,
                                 site_models.logistic_classifier_sites, site_models.svm_classifier_sites])
def test_classifiers_beat_the_floor(spark, sf001, job):
    n, err, base = _error_and_baseline(spark, sf001, job(spark, sf001))
    assert n >= 1000
    assert err <= base + 0.01


@pytest.mark.parametrize("job", [site_models.rf_regressor_sites, site_models.gbt_regressor_sites,
                                 site_models.linear_regression_sites])
def test_regressors_explain_the_score(spark, sf001, job):
    df = job(spark, sf001)
    r = df.agg(
        F.count("*").alias("n"),
        (1 - F.sum((F.col("label") - F.col("prediction")) ** 2) / (F.var_pop("label") * F.count("*"))).alias("r2"),
        F.count_if(F.isnan("prediction") | F.col("prediction").isNull()).alias("bad"),
    ).first()
    assert r["n"] >= 1000 and r["r2"] >= 0.2 and r["bad"] == 0


def test_forest_is_repeatable(spark, sf001):
    a = sorted(tuple(r) for r in site_models.rf_classifier_sites(spark, sf001).collect())
    b = sorted(tuple(r) for r in site_models.rf_classifier_sites(spark, sf001).collect())
    assert a == b


def test_linear_fit_predicts_with_its_coefficients(spark, sf001):
    fit = site_models.linear_regression_fit(spark, sf001).first()
    scored = site_models.regression_split(spark, sf001).where("side = 'test'").limit(50).collect()
    preds = {r["site_id"]: r["prediction"] for r in site_models.linear_regression_sites(spark, sf001).collect()}
    for row in scored:
        expect = fit["intercept"] + sum(c * x for c, x in zip(fit["coefficients"], row["features"]))
        assert math.isclose(preds[row["site_id"]], expect, rel_tol=1e-9, abs_tol=1e-9)


def test_tree_features_route_nan_like_infinity(spark):
    from tabular_learn.operators.learners import tree_safe

    df = spark.createDataFrame([([float("nan"), float("inf"), float("-inf"), 1.5],)], "f array<double>")
    got = df.select(tree_safe(F.col("f"))).first()[0]
    assert got[0] == got[1] == 1.7976931348623157e308 and got[2] == -1.7976931348623157e308 and got[3] == 1.5


def test_experiment_forests_meet_the_baseline(spark, sf01):
    data = experiments.ExperimentData(spark, sf01)
    forests = data.checked().where(
        "status = 'ok' AND obstacle IS NULL AND algorithm = 'Random Forest for Classification' AND test_is_labelled AND n_test >= 200"
    ).collect()
    parsed = data.parsed_by_file()
    for r in forests:
        o = experiments.run_experiment(parsed, r)
        train, test = experiments.train_and_test_rows(parsed, r)
        assert (train.count(), test.count()) == (r["n_train"], r["n_test"])
        majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
        baseline = test.agg(F.avg((F.col("label") != majority).cast("double"))).first()[0]
        assert o.metrics["test_error"] <= baseline + 0.02
    assert forests


def test_naive_bayes_predicts_class_values(spark):
    rows = [(i, float(i % 2 * 2), [9.0, 1.0] if i % 2 else [1.0, 9.0]) for i in range(40)]
    df = spark.createDataFrame(rows, "k bigint, label double, features array<double>")
    s = Settings("Naive Bayes for Classification", num_classes=3)
    scored = predict(fit(df, s, key_col="k"), df, s)
    assert scored.where("prediction != label").count() == 0
