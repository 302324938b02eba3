"""Jobs that train a model and report on it: counts, value ranges and what they write."""

import glob

import pytest
from pyspark.sql import functions as F

from tabular_learn.plans import experiments, site_models
from tests.helpers import lines_df, write_tables


@pytest.fixture(scope="module")
def split(spark, sf0001):
    return site_models.classification_split(spark, sf0001)


@pytest.mark.parametrize("job", [site_models.svm_classifier_sites, site_models.naive_bayes_sites, site_models.hard_vote_predictions])
def test_every_held_out_site_gets_a_class(spark, sf0001, split, job):
    found = job(spark, sf0001)
    held_out = split.where("side = 'test'").select("site_id", "label")
    assert found.select("site_id", "label").exceptAll(held_out).isEmpty() and found.count() == held_out.count()
    assert found.where("prediction not in (0, 1)").isEmpty()
    if "votes" in found.columns:
        assert found.where(F.aggregate("votes", F.lit(0), lambda a, x: a + x) != 10).isEmpty()


def test_reports_agree_on_the_held_out_sites(spark, sf0001, split):
    n = split.where("side = 'test'").count()
    votes = site_models.soft_vs_hard_vote(spark, sf0001).first()
    report = site_models.site_forest_report(spark, sf0001).first()
    assert votes.n_test == report.n_test == n and report.n_train == split.count() - n
    assert abs(votes.error_hard - report.test_error) < 1e-12 and votes.n_disagree <= n
    grid = site_models.forest_param_grid(spark, sf0001, num_trees=(5, 10), max_depths=(5,)).collect()
    assert {(r.num_trees, r.max_depth, r.n_test) for r in grid} == {(5, 5, n), (10, 5, n)}
    assert abs([r.test_error for r in grid if r.num_trees == 10][0] - report.test_error) < 1e-12
    compared = site_models.algorithm_comparison_sites(spark, sf0001).collect()
    assert len(compared) == 5 and all(r.n_test == n and r.error_message is None for r in compared)


def test_unlabelled_sites_are_scored(spark, sf0001):
    found = site_models.score_unlabeled_sites(spark, sf0001)
    assert not found.isEmpty() and found.where("prediction not in (0, 1)").isEmpty()


@pytest.mark.parametrize("job, kind", [(experiments.split_experiment, "alone"), (experiments.holdout_experiment, "labelled")])
def test_one_experiment_reports_on_all_its_lines(spark, sf01, job, kind):
    row = job(spark, sf01).first()
    request = spark.read.parquet(f"{sf01}/experiments.parquet").where(F.col("experiment_id") == row.experiment_id).first()
    lines = experiments.ExperimentData(spark, sf01).parsed().groupBy("file_id").count()
    n = {r.file_id: r["count"] for r in lines.where(F.col("file_id").isin(request.train_file_id, request.test_file_id or 0)).collect()}
    if kind == "alone":
        assert request.test_file_id is None and row.n_train + row.n_test == row.n_rows == n[request.train_file_id]
    else:
        assert (row.n_train, row.n_test) == (n[request.train_file_id], n.get(request.test_file_id, 0)) and row.n_test > 0
    if row.test_error is not None:
        assert 0 <= row.test_error <= 1 and abs(row.precision + row.test_error - 1) < 1e-12 and row.mse is None
    else:
        assert row.mse >= 0 and abs(row.rmse**2 - row.mse) < 1e-6 * row.mse + 1e-12


def test_random_split_is_near_its_share(spark, sf001, sf01):
    for data in (sf001, sf01):
        sides = experiments.train_test_split_random(spark, data)
        counts = sides.groupBy("experiment_id").agg(F.count("*").alias("n"), F.expr("count_if(side = 'test')").alias("test")).collect()
        assert counts and all(abs(r.test - 0.3 * r.n) <= 4 * (0.21 * r.n) ** 0.5 + 1 for r in counts)


def test_relabelled_and_scored_files(spark, sf01, tmp_path):
    rows = experiments.relabel_test_file(spark, sf01, output_root=str(tmp_path))
    folders = glob.glob(f"{tmp_path}/**/*_labelDirectory", recursive=True)
    assert len(folders) == 1 and spark.read.text(folders[0]).exceptAll(rows.select("text")).isEmpty()
    assert rows.count() == spark.read.text(folders[0]).count() > 0


@pytest.mark.parametrize("algorithm", ["Random Forest for Classification", "Naive Bayes for Classification"])
def test_every_line_of_an_unlabelled_file_is_scored(spark, algorithm):
    train = "x\ty\tclass\n" + "\n".join(f"{i % 10}\t{i % 3}\t{int(i % 10 > 5)}" for i in range(300))
    unlabelled = "X\tother\n9\t1\n0\t1\nNaN\t2\nInfinity\t0"  # bound by position
    params = "params array<struct<name string, value string>>"
    base = write_tables(spark, {
        "tsv_lines": lines_df(spark, {1: train, 2: unlabelled}),
        "tsv_files": spark.createDataFrame([(1, "/a"), (2, "/b")], "file_id bigint, path string"),
        "experiments": spark.createDataFrame(
            [(5, 1, 2, "class", algorithm, [], False)],
            f"experiment_id bigint, train_file_id bigint, test_file_id bigint, label_name string, algorithm string, {params}, test_labeled boolean",
        ),
    })
    found = {r.line_no: (r.experiment_id, r.prediction) for r in experiments.score_unlabeled_file(spark, base).collect()}
    assert set(found) == {2, 3, 4, 5} and all(e == 5 and p in (0.0, 1.0) for e, p in found.values())
    if algorithm.startswith("Random"):
        assert (found[2][1], found[3][1]) == (1.0, 0.0)


def test_any_file_can_be_relabelled(spark, tmp_path):
    body = "\n".join(f"{i % 10}\t{int(i % 10 > 5)}\t0.5" for i in range(300))
    files = {1: "x\ty\n1\tbad", 2: "x\tclass\tz\n" + body, 3: "A\tB\tC\n9\t0\t0.5\n0\t1\t0.5", 4: "a\tb\n1\t2"}
    named = spark.createDataFrame([(i, f"/{i}") for i in files], "file_id bigint, path string")
    base = write_tables(spark, {"tsv_lines": lines_df(spark, files), "tsv_files": named})
    split = experiments.relabel_file(spark, base).collect()
    assert {r.file_id for r in split} == {2} and 50 < len(split) < 130
    assert all(r.prediction == float(r.features[0] > 5) and r.text == f"({r.prediction},[{r.features[0]},0.5])" for r in split)
    found = experiments.relabel_file(spark, base, 2, "class", 3, out_dir=f"{tmp_path}/out")
    assert {(r.file_id, r.line_no, r.text) for r in found.collect()} == {(3, 2, "(1.0,[9.0,0.5])"), (3, 3, "(0.0,[0.0,0.5])")}
    assert {r.value for r in spark.read.text(f"{tmp_path}/out").collect()} == {r.text for r in found.collect()}
    for train, label, test in ((1, "y", None), (2, "nope", None), (2, "x", None), (2, "class", 4)):
        with pytest.raises(ValueError, match="can't relabel"):
            experiments.relabel_file(spark, base, train, label, test)
