"""Experiment requests: validate, bind files to labels and features, train, score, report.

An experiment names a training file, optionally a separate test file, a label
column by header name, a menu algorithm and text parameters. Everything that
touches file contents is a DataFrame job over ``tsv_lines`` restricted (by a
semi join) to the files the requests reference; per-request decisions are joins
against small per-file and per-label-column summaries, each written once. Only
request metadata -- one row per experiment -- and fitted models reach the driver.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.functions.hashing import DEFAULT_SEED, random_side
from tabular_learn.functions.numbers import is_whole, parse_cells
from tabular_learn.functions.text import labeled_point_text
from tabular_learn.operators import classification as cls
from tabular_learn.operators.features import without_position
from tabular_learn.operators.learners import MENU, Settings, fit, predict
from tabular_learn.operators.regression import regression_metrics
from tabular_learn.operators.versions import latest_versions
from tabular_learn.plans.files import file_facts
from tabular_learn.sources import fs, tsv
from tabular_learn.sources.tables import read_table

FORESTS = ("Random Forest for Classification", "Random Forest for Regression")
BOOSTED = ("Gradient Boosted Trees for Classification", "Gradient Boosted Trees for Regression")
CLASSIFIERS = tuple(name for name, (_, task) in MENU.items() if task == "classification")

RESULT_SCHEMA = (
    "experiment_id bigint, status string, reason string, n_train bigint, n_test bigint, test_error double, "
    "precision double, auc double, mse double, rmse double, mae double, r2 double"
)
RUN_SCHEMA = (
    "experiment_id bigint, n_rows bigint, n_train bigint, n_test bigint, test_error double, precision double, "
    "auc double, mse double, rmse double, mae double, r2 double"
)
PARAMS_SCHEMA = (
    "experiment_id bigint, algorithm string, num_trees int, num_classes int, max_depth int, max_bins int, "
    "impurity string, feature_subset_strategy string, seed bigint"
)
ERROR_SCHEMA = "experiment_id bigint, reason string, message string"
SCORE_SCHEMA = "experiment_id bigint, line_no bigint, label double, prediction double"
CELL_SCHEMA = "experiment_id bigint, label double, prediction double, n bigint"
RECORDED_TOGETHER = 64  # experiments whose results are worked out and written by the same jobs


# --- parameters -----------------------------------------------------------------------------

def menu_algorithm(text: Column) -> Column:
    """The menu name equal to ``text`` trimmed, inner white space collapsed, case ignored."""
    key = F.lower(F.regexp_replace(F.regexp_replace(text, r"^\s+|\s+$", ""), r"\s+", " "))
    out = F.lit(None).cast("string")
    for name in MENU:
        out = F.when(key == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out


def _last_value(name: str) -> Column:
    return F.try_element_at(F.filter("params", lambda p: p["name"] == F.lit(name)), F.lit(-1))["value"]


def _present(name: str) -> Column:
    return F.exists("params", lambda p: p["name"] == F.lit(name))


def _int_param(name: str, default: int, cast: str = "int") -> Column:
    v = F.trim(_last_value(name))
    parsed = F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast(cast))
    return F.when(~_present(name), F.lit(default).cast(cast)).otherwise(parsed)


def _text_param(name: str, default: Column) -> Column:
    v = F.trim(_last_value(name))
    return F.when(~_present(name), default).otherwise(F.when(v != "", v))


def resolve_params(requests: DataFrame) -> DataFrame:
    """Typed settings per request with the product's defaults; null where a value
    does not parse or the setting does not apply to the algorithm."""
    alg = menu_algorithm(F.col("algorithm"))
    forest = alg.isin(*FORESTS)
    trees = forest | alg.isin(*BOOSTED)
    classifier = alg.isin(*CLASSIFIERS)
    default_impurity = F.when(alg == F.lit("Random Forest for Regression"), F.lit("variance")).otherwise(F.lit("gini"))
    return requests.select(
        "experiment_id",
        alg.alias("algorithm"),
        F.when(forest, _int_param("numTrees", 10)).alias("num_trees"),
        F.when(classifier, _int_param("numClasses", 2)).alias("num_classes"),
        F.when(trees, _int_param("maxDepth", 5)).alias("max_depth"),
        F.when(trees, _int_param("maxBins", 32)).alias("max_bins"),
        F.when(forest, _text_param("impurity", default_impurity)).alias("impurity"),
        F.when(forest, _text_param("featureSubsetStrategy", F.lit("auto"))).alias("feature_subset_strategy"),
        F.when(trees, _int_param("seed", DEFAULT_SEED, "bigint")).alias("seed"),
    )


def settings_from(row) -> Settings:
    """Training settings of one resolved request; settings that don't apply to its algorithm keep
    their defaults. Regression forests always use variance."""
    given = {c: row[c] for c in ("num_trees", "num_classes", "max_depth", "max_bins", "feature_subset_strategy", "seed")}
    classifier_forest = row["algorithm"] == "Random Forest for Classification"
    impurity = row["impurity"].lower() if classifier_forest else None
    return Settings(algorithm=row["algorithm"]).with_defaults(**given, impurity=impurity)


def _obstacle() -> Column:
    """What keeps a valid request from training, as (reason, message); null if nothing does."""
    alg = F.col("algorithm")
    forest, boosted = alg.isin(*FORESTS), alg.isin(*BOOSTED)
    bayes, linear = alg == "Naive Bayes for Classification", alg.startswith("Linear model")
    regression = alg.endswith("for Regression")

    def outside(c: str, *allowed: str) -> Column:
        return ~F.coalesce(F.lower(c).isin(*allowed), F.lit(False))

    rules = [
        ((forest | boosted) & ~F.coalesce(F.col("max_depth").between(0, 30), F.lit(False)), "bad_setting", "maxDepth must be a whole number from 0 to 30"),
        ((forest | boosted) & ~F.coalesce(F.col("max_bins") >= 2, F.lit(False)), "bad_setting", "maxBins must be a whole number of 2 or more"),
        ((forest | boosted) & F.col("seed").isNull(), "bad_setting", "seed must be a whole number"),
        (forest & outside("feature_subset_strategy", "auto", "all", "sqrt", "log2", "onethird"), "bad_setting",
         "featureSubsetStrategy must be auto, all, sqrt, log2 or onethird"),
        (forest & ~regression & outside("impurity", "gini", "entropy"), "bad_setting", "impurity must be gini or entropy"),
        (boosted & ~regression & (F.col("t_hi") > 1), "bad_label", "boosted trees tell two classes apart, but a label is neither 0 nor 1"),
        (regression & ~F.col("t_finite"), "bad_label", "a label is NaN or infinite"),
        ((bayes | linear) & ~F.col("t_features_finite"), "bad_feature", "a feature is NaN or infinite, which this learner can't use"),
        (bayes & F.col("t_features_negative"), "bad_feature", "a feature is negative, which naive Bayes can't use"),
    ]
    return F.coalesce(*[F.when(c, F.struct(F.lit(r).alias("reason"), F.lit(m).alias("message"))) for c, r, m in rules])


# --- the data of a set of requests ---------------------------------------------------------------

class ExperimentData:
    """The requests of ``experiments`` and the files they reference."""

    def __init__(self, spark: SparkSession, base_dir: str, requests: DataFrame | None = None):
        self.spark = spark
        src = read_table(spark, base_dir, "experiments") if requests is None else requests
        self.requests = src.dropDuplicates(["experiment_id"])
        self.files = read_table(spark, base_dir, "tsv_files").select("file_id", "path")
        referenced = self.requests.select(F.col("train_file_id").alias("file_id")).union(
            self.requests.where(F.col("test_file_id").isNotNull()).select(F.col("test_file_id").alias("file_id"))
        ).distinct()
        self.lines = read_table(spark, base_dir, "tsv_lines").join(referenced, "file_id", "left_semi")
        self.resolved = resolve_params(self.requests)
        self._facts: DataFrame | None = None
        self._validated: DataFrame | None = None

    def _written(self, df: DataFrame, name: str) -> DataFrame:
        path = fs.fresh_dir(self.spark, f"experiments/{name}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def facts(self) -> DataFrame:
        """One row per referenced file, worked out once."""
        if self._facts is None:
            self._facts = self._written(file_facts(self.lines), "file-facts")
        return self._facts

    def parsed(self) -> DataFrame:
        """(file_id, line_no, values) of referenced files that have no bad line."""
        clean = self.facts().where("n_bad_lines = 0").select("file_id")
        good = tsv.data_lines(self.lines.join(clean, "file_id", "left_semi"))
        return good.select("file_id", "line_no", parse_cells(F.col("cells")).alias("values"))

    def parsed_by_file(self) -> DataFrame:
        """The parsed rows, written with a folder for each file: who asks for one file reads no other."""
        path = fs.fresh_dir(self.spark, "experiments/parsed")
        # Brings a file's rows together, but splits files that are larger than a task should be.
        rows = self.spark.sql("SELECT /*+ REBALANCE(file_id) */ * FROM {rows}", rows=self.parsed())
        rows.write.partitionBy("file_id").parquet(path)
        return self.spark.read.schema("line_no bigint, values array<double>, file_id bigint").parquet(path)

    def bound(self) -> DataFrame:
        """Requests joined with resolved parameters, file facts and the label position."""
        facts = self.facts()
        known = self.files.select("file_id", F.lit(True).alias("known"))
        t = facts.select(*[F.col(c).alias(f"t_{c}") for c in facts.columns])
        s = facts.select(*[F.col(c).alias(f"s_{c}") for c in facts.columns])
        tk = known.select(F.col("file_id").alias("t_file_id"), F.col("known").alias("t_known"))
        sk = known.select(F.col("file_id").alias("s_file_id"), F.col("known").alias("s_known"))
        r = self.requests.select("experiment_id", "train_file_id", "test_file_id", "label_name", "test_labeled")
        j = (
            r.join(self.resolved, "experiment_id")
            .join(tk, F.col("train_file_id") == F.col("t_file_id"), "left")
            .join(sk, F.col("test_file_id") == F.col("s_file_id"), "left")
            .drop("t_file_id", "s_file_id")
            .join(t, F.col("train_file_id") == F.col("t_file_id"), "left")
            .join(s, F.col("test_file_id") == F.col("s_file_id"), "left")
        )
        pos = F.array_position(F.col("t_names"), F.trim(F.col("label_name"))) - 1
        labelled = F.coalesce(F.col("test_labeled"), F.lit(True))
        return j.withColumn("label_pos", pos.cast("int")).withColumn("test_is_labelled", labelled)

    def label_stats(self, bound: DataFrame) -> DataFrame:
        """(file_id, label_pos, lo, hi, whole) over the label column of each referenced
        training file and labelled test file; one value per row, no explode of all cells."""
        pairs = bound.where(F.col("label_pos") >= 0).select(
            F.col("train_file_id").alias("file_id"), "label_pos"
        ).union(
            bound.where((F.col("label_pos") >= 0) & F.col("test_file_id").isNotNull() & F.col("test_is_labelled"))
            .select(F.col("test_file_id").alias("file_id"), "label_pos")
        ).distinct()
        # A test file can have fewer columns than its training file; then there is no such value.
        vals = self.parsed().join(pairs, "file_id").select(
            "file_id", "label_pos", F.get("values", F.col("label_pos")).alias("v"),
            without_position(F.col("values"), F.col("label_pos")).alias("features"),
        )

        def finite(x: Column) -> Column:
            return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))

        stats = vals.groupBy("file_id", "label_pos").agg(
            F.min("v").alias("lo"), F.max("v").alias("hi"), F.bool_and(is_whole(F.col("v"))).alias("whole"),
            F.bool_and(finite(F.col("v"))).alias("finite"),
            F.bool_and(F.forall("features", finite)).alias("features_finite"),
            F.bool_or(F.exists("features", lambda x: x < 0)).alias("features_negative"),
        )
        return self._written(stats, "label-ranges")

    def validation(self) -> DataFrame:
        """(experiment_id, status, reason) with the first failing check as reason, how the files are
        bound, and for valid requests the ``obstacle`` that their data or settings put to training."""
        if self._validated is not None:
            return self._validated
        b = self._written(self.bound(), "bound-requests")
        stats = self.label_stats(b)
        ts = stats.select(F.col("file_id").alias("_tf"), F.col("label_pos").alias("_tp"),
                          F.col("lo").alias("t_lo"), F.col("hi").alias("t_hi"), F.col("whole").alias("t_whole"),
                          *[F.col(c).alias(f"t_{c}") for c in ("finite", "features_finite", "features_negative")])
        ss = stats.select(F.col("file_id").alias("_sf"), F.col("label_pos").alias("_sp"),
                          F.col("lo").alias("s_lo"), F.col("hi").alias("s_hi"), F.col("whole").alias("s_whole"))
        b = b.join(ts, (F.col("train_file_id") == F.col("_tf")) & (F.col("label_pos") == F.col("_tp")), "left").join(
            ss,
            (F.col("test_file_id") == F.col("_sf")) & (F.col("label_pos") == F.col("_sp")) & F.col("test_is_labelled"),
            "left",
        )
        has_test = F.col("test_file_id").isNotNull()

        def no(c: str) -> Column:
            return F.coalesce(F.col(c), F.lit(False))

        def zero(c: str) -> Column:
            return F.coalesce(F.col(c), F.lit(0))

        train_bad = (zero("t_n_bad_lines") > 0) | no("t_duplicate_names") | (zero("t_n_data_lines") == 0)
        test_bad = has_test & ((zero("s_n_bad_lines") > 0) | no("s_duplicate_names"))
        expected_width = F.col("t_width") - F.when(F.col("test_is_labelled"), 0).otherwise(1)
        forest = F.col("algorithm").isin(*FORESTS)
        classifier = F.col("algorithm").isin(*CLASSIFIERS)
        bad_param = (forest & (F.col("num_trees").isNull() | (F.col("num_trees") < 1))) | (
            classifier & (F.col("num_classes").isNull() | (F.col("num_classes") < 2))
        )
        k1 = F.col("num_classes") - 1

        def out_of_range(lo, hi, whole):
            return F.coalesce((F.col(lo) < 0) | (F.col(hi) > k1) | ~F.col(whole), F.lit(False))

        bad_label = classifier & (out_of_range("t_lo", "t_hi", "t_whole") | out_of_range("s_lo", "s_hi", "s_whole"))
        reason = (
            F.when(F.col("algorithm").isNull(), F.lit("unknown_algorithm"))
            .when(~no("t_known") | (has_test & ~no("s_known")), F.lit("missing_file"))
            .when(train_bad | test_bad, F.lit("bad_file"))
            .when(F.coalesce(F.col("label_pos"), F.lit(-1)) < 0, F.lit("unknown_label"))
            .when(has_test & (zero("s_width") != expected_width), F.lit("width_mismatch"))
            .when(bad_param, F.lit("bad_param"))
            .when(bad_label, F.lit("bad_label"))
        )
        validated = b.select(
            "experiment_id",
            F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
            reason.alias("reason"),
            "label_pos", "train_file_id", "test_file_id", "test_is_labelled",
            F.coalesce(F.col("seed"), F.lit(DEFAULT_SEED)).alias("split_seed"),
            "t_n_data_lines", "s_n_data_lines", F.when(reason.isNull(), _obstacle()).alias("obstacle"),
        )
        self._validated = self._written(validated, "validation")
        return self._validated

    def checked(self) -> DataFrame:
        """Every request with its validation, resolved settings, the rows it trains and tests on
        (``n_train``, ``n_test``), and what keeps it from training, if anything."""
        v = self.validation()
        alone = v.where("status = 'ok' and test_file_id is null")
        lines = self.parsed().select("file_id", "line_no").join(
            alone.select("experiment_id", F.col("train_file_id").alias("file_id"), "split_seed"), "file_id"
        )
        split = lines.groupBy("experiment_id").agg(
            F.count_if(split_side(lines) == "train").alias("n_1"), F.count_if(split_side(lines) == "test").alias("n_2")
        )
        counted = v.join(split, "experiment_id", "left").withColumns({
            "n_train": F.when(F.col("status") == "ok", F.coalesce("n_1", "t_n_data_lines")),
            "n_test": F.when(F.col("status") == "ok", F.coalesce("n_2", "s_n_data_lines", F.lit(0))),
        })
        no_rows = F.struct(F.lit("no_rows").alias("reason"), F.lit("the split leaves no row to train on").alias("message"))
        obstacle = F.coalesce("obstacle", F.when(F.col("n_train") == 0, no_rows))
        counted = counted.withColumn("obstacle", obstacle).drop("n_1", "n_2", "t_n_data_lines", "s_n_data_lines")
        return self._written(counted.join(self.resolved, "experiment_id"), "checked-requests")

    def ok(self) -> DataFrame:
        return self.validation().where(F.col("status") == "ok")

    def training_rows(self, ok: DataFrame | None = None) -> DataFrame:
        ok = self.ok() if ok is None else ok
        e = ok.select("experiment_id", F.col("train_file_id").alias("file_id"), "label_pos", "split_seed", "test_file_id")
        j = self.parsed().join(e, "file_id")
        return j.select(
            "experiment_id", "line_no",
            F.element_at("values", F.col("label_pos") + 1).alias("label"),
            without_position(F.col("values"), F.col("label_pos")).alias("features"),
            "split_seed", "test_file_id",
        )

    def test_rows(self, ok: DataFrame | None = None) -> DataFrame:
        ok = self.ok() if ok is None else ok
        e = ok.where(F.col("test_file_id").isNotNull()).select(
            "experiment_id", F.col("test_file_id").alias("file_id"), "label_pos", "test_is_labelled"
        )
        j = self.parsed().join(e, "file_id")
        labelled = F.col("test_is_labelled")
        return j.select(
            "experiment_id", "line_no",
            F.when(labelled, F.element_at("values", F.col("label_pos") + 1)).alias("label"),
            F.when(labelled, without_position(F.col("values"), F.col("label_pos"))).otherwise(F.col("values")).alias("features"),
        )


def split_side(rows: DataFrame) -> Column:
    """'train' or 'test' for a single-file experiment's row, by a hash of seed, experiment
    and line: random-looking, independent of content, stable under any partitioning."""
    return random_side(DEFAULT_SEED, F.col("split_seed"), F.col("experiment_id"), F.col("line_no"))


# --- jobs: request level -----------------------------------------------------------------------

def experiment_params_resolved(spark: SparkSession, base_dir: str) -> DataFrame:
    return ExperimentData(spark, base_dir).resolved


def experiment_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status and first failing check per request; rejections are written with their reason."""
    out_dir = out_dir or fs.fresh_dir(spark, "experiment_validation")
    ExperimentData(spark, base_dir).validation().select("experiment_id", "status", "reason").write.mode(
        "overwrite"
    ).partitionBy("status").parquet(out_dir)
    return spark.read.parquet(out_dir).select("experiment_id", "status", "reason")


def experiment_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return ExperimentData(spark, base_dir).training_rows().select("experiment_id", "line_no", "label", "features")


def experiment_test_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return ExperimentData(spark, base_dir).test_rows().select("experiment_id", "line_no", "label", "features")


def train_test_split_random(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = ExperimentData(spark, base_dir).training_rows().where(F.col("test_file_id").isNull())
    return rows.select("experiment_id", "line_no", split_side(rows).alias("side"))


def experiment_label_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label distribution of each valid experiment's training rows, majority flagged."""
    rows = ExperimentData(spark, base_dir).training_rows()
    counts = rows.groupBy("experiment_id", "label").agg(F.count("*").alias("n"))
    cells = counts.withColumn("prediction", F.col("label"))
    maj = cls.majority_label(cells, ["experiment_id"]).select("experiment_id", "majority_label", "total")
    return counts.join(maj, "experiment_id").select(
        "experiment_id", "label", "n", (F.col("n") / F.col("total")).alias("share"),
        (F.col("label") == F.col("majority_label")).alias("is_majority"),
    )


def experiment_failures(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid requests that can't be trained, with the reason and what to correct.

    Found from settings and data before any training; the list is written as a table.
    """
    out_dir = out_dir or fs.fresh_dir(spark, "experiment_failures")
    found = ExperimentData(spark, base_dir).checked().where("obstacle is not null")
    found.select("experiment_id", "algorithm", "obstacle.reason", "obstacle.message").write.parquet(out_dir)
    return spark.read.parquet(out_dir)


# --- jobs: one experiment -------------------------------------------------------------------------

@dataclass
class Outcome:
    settings: Settings
    metrics: dict
    cells: DataFrame | None
    predictions: DataFrame


def _class_metrics(cells: DataFrame, key: str) -> DataFrame:
    """(key, test_error, precision, auc) from confusion cells."""
    error = cls.ratio(F.col("n_wrong"), F.col("n"))
    auc = cls.class_score_auc(cells, [key]).select(key, "auc")
    counts = cls.error_counts_from_cells(cells, [key]).join(auc, key, "left")
    return counts.select(key, error.alias("test_error"), (1 - error).alias("precision"), "auc")


def _value_metrics(usable: DataFrame, key: str) -> DataFrame:
    return regression_metrics(usable, [key]).select(key, "mse", "rmse", "mae", "r2")


def _metrics(scored: DataFrame, task: str) -> tuple[dict, DataFrame | None]:
    usable = cls.usable_pairs(scored).withColumn("_g", F.lit(0))
    cells = cls.confusion_cells(usable, ["_g"]) if task == "classification" else None
    row = (_value_metrics(usable, "_g") if cells is None else _class_metrics(cells, "_g")).drop("_g").first()
    return row.asDict() if row else {}, None if cells is None else cells.drop("_g")


def train_and_test_rows(parsed: DataFrame, request) -> tuple[DataFrame, DataFrame]:
    """(line_no, label, features) of both sides of one checked request, from its own files only."""
    position = request["label_pos"]

    def rows(file_id: int, labelled: bool = True) -> DataFrame:
        label = F.element_at("values", position + 1) if labelled else F.lit(None).cast("double")
        features = without_position(F.col("values"), F.lit(position)) if labelled else F.col("values")
        own = parsed.where(F.col("file_id") == F.lit(file_id))
        return own.select("line_no", label.alias("label"), features.alias("features"))

    train = rows(request["train_file_id"])
    if request["test_file_id"] is not None:
        return train, rows(request["test_file_id"], request["test_is_labelled"])
    ids = {c: F.lit(request[c]).cast("bigint") for c in ("split_seed", "experiment_id")}
    sided = train.withColumns(ids)
    return tuple(sided.where(split_side(sided) == side).drop(*ids) for side in ("train", "test"))


def train_and_score(parsed: DataFrame, request) -> DataFrame:
    """Train one row of ``checked`` and predict its test rows: on a 70/30 split without a test file,
    else on all of the training file and all of the test file."""
    s = settings_from(request)
    train, test = train_and_test_rows(parsed, request)
    model = fit(train, s, key_col="line_no", n_rows=request["n_train"])
    return predict(model, test, s).select("line_no", "label", "prediction", "features")


def run_experiment(parsed: DataFrame, request) -> Outcome:
    """Train and evaluate one row of ``checked``."""
    s = settings_from(request)
    scored_dir = fs.fresh_dir(parsed.sparkSession, "experiment_scores")
    scored = train_and_score(parsed, request)
    scored.write.parquet(scored_dir)
    scored = parsed.sparkSession.read.schema(scored.schema).parquet(scored_dir)
    if request["test_file_id"] is not None and not request["test_is_labelled"]:
        return Outcome(s, {}, None, scored)
    return Outcome(s, *_metrics(scored, s.task), scored)


def _chosen(spark: SparkSession, base_dir: str, experiment_id: int | None, kind: str):
    """The request to run and its files' parsed rows: the one asked for, or the lowest id of a kind."""
    requests = read_table(spark, base_dir, "experiments")
    if experiment_id is not None:
        requests = requests.where(F.col("experiment_id") == F.lit(experiment_id))
    data = ExperimentData(spark, base_dir, requests=requests)
    request = data.checked().where("status = 'ok' and obstacle is null").where(kind).orderBy("experiment_id").first()
    if request is None:
        if experiment_id is not None:
            raise ValueError(f"experiment {experiment_id} can't be run this way: it is not valid, or needs {kind}")
        return None, None
    ids = [request[c] for c in ("train_file_id", "test_file_id") if request[c] is not None]
    return request, data._written(data.parsed().where(F.col("file_id").isin(ids)), "parsed")


def _rows(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Rows of ``schema`` from dicts; what a dict doesn't have is null."""
    names = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], schema)


def _params_rows(spark: SparkSession, requests: list) -> DataFrame:
    """The settings that each of the requests is trained with."""
    used = [vars(settings_from(r)) | {"experiment_id": r["experiment_id"]} for r in requests]
    return _rows(spark, PARAMS_SCHEMA, used)


def _run_and_report(spark: SparkSession, base_dir: str, experiment_id: int | None, kind: str, job: str) -> DataFrame:
    request, parsed = _chosen(spark, base_dir, experiment_id, kind)
    if request is None:
        return spark.createDataFrame([], RUN_SCHEMA)
    o, out = run_experiment(parsed, request), fs.fresh_dir(spark, job)
    if o.cells is not None:
        o.cells.write.parquet(f"{out}/cells")
    _params_rows(spark, [request]).write.parquet(f"{out}/params")
    return _rows(spark, RUN_SCHEMA, [request.asDict() | o.metrics | {"n_rows": request["n_train"] + request["n_test"]}])


def split_experiment(spark: SparkSession, base_dir: str, experiment_id: int | None = None) -> DataFrame:
    """Run one single-file experiment end to end and report counts and metrics.

    Confusion cells and the settings used are written beside it. Without an id the lowest that fits
    is taken; if there is none, the result is empty.
    """
    return _run_and_report(spark, base_dir, experiment_id, "test_file_id is null", "split_experiment")


def holdout_experiment(spark: SparkSession, base_dir: str, experiment_id: int | None = None) -> DataFrame:
    """Like ``split_experiment``, for one that trains on all of one file and tests on all of another."""
    return _run_and_report(spark, base_dir, experiment_id, "test_file_id is not null and test_is_labelled", "holdout_experiment")


def relabel_test_file(
    spark: SparkSession, base_dir: str, experiment_id: int | None = None, output_root: str | None = None
) -> DataFrame:
    """Replace each test row's label by the model's prediction and save the test set as
    labelled-point text, under ``output_root`` at the test file's path plus '_labelDirectory'.

    Without a root the text goes to a new folder under the session's checkpoint folder.
    """
    schema = "line_no bigint, prediction double, features array<double>, text string"
    request, parsed = _chosen(spark, base_dir, experiment_id, "test_file_id is not null and algorithm like '%for Classification'")
    if request is None:
        return spark.createDataFrame([], schema)
    scored = run_experiment(parsed, request).predictions
    files = read_table(spark, base_dir, "tsv_files")
    path = files.where(F.col("file_id") == F.lit(request["test_file_id"])).first()["path"]
    work = fs.fresh_dir(spark, "relabel_test_file")
    text = labeled_point_text(F.col("prediction"), F.col("features"))
    scored.select("line_no", "prediction", "features", text.alias("text")).write.parquet(f"{work}/rows")
    table = spark.read.parquet(f"{work}/rows")
    table.select("text").write.text(f"{(output_root or work).rstrip('/')}/{path.lstrip('/')}_labelDirectory")
    return table


def _first_classes(spark: SparkSession, base_dir: str, num_classes: int) -> tuple[int, str] | None:
    """The lowest clean file with a column that holds several classes and nothing else, and its name."""
    lines = read_table(spark, base_dir, "tsv_lines")
    clean = file_facts(lines).where("n_bad_lines = 0 and n_data_lines > 0 and not duplicate_names").select("file_id", "names")
    rows = tsv.data_lines(lines.join(clean, "file_id", "left_semi")).select("file_id", F.posexplode(parse_cells(F.col("cells"))).alias("at", "v"))
    columns = rows.groupBy("file_id", "at").agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.bool_and(is_whole(F.col("v"))).alias("whole"))
    found = columns.where((F.col("lo") >= 0) & (F.col("hi") < num_classes) & (F.col("lo") < F.col("hi")) & F.col("whole"))
    row = found.join(clean, "file_id").orderBy("file_id", F.desc("at")).select("file_id", F.get("names", F.col("at"))).first()
    return None if row is None else tuple(row)


def relabel_file(
    spark: SparkSession, base_dir: str, train_file: int | None = None, label: str | None = None, test_file: int | None = None,
    num_trees: int = 10, num_classes: int = 2, out_dir: str | None = None,
) -> DataFrame:
    """Train the default forest on any uploaded file and save its test rows with predicted labels.

    Needs no experiment request. With a test file all of it is tested, bound by position, and all of
    the training file trains; otherwise the latter is split 70/30. The labelled-point text goes to
    ``out_dir``. Files or labels that can't be used raise an error that says why. Without a training
    file, the first is taken that has a column of classes, the last such column being the label.
    """
    schema = "file_id bigint, line_no bigint, prediction double, features array<double>, text string"
    if train_file is None:
        chosen = _first_classes(spark, base_dir, num_classes)
        if chosen is None:
            return spark.createDataFrame([], schema)
        train_file, label = chosen
    params = [("numTrees", str(num_trees)), ("numClasses", str(num_classes))]
    request = spark.createDataFrame(
        [(train_file, train_file, test_file, label, "Random Forest for Classification", params, True)],
        "experiment_id bigint, train_file_id bigint, test_file_id bigint, label_name string, algorithm string, "
        "params array<struct<name string, value string>>, test_labeled boolean",
    )
    data = ExperimentData(spark, base_dir, requests=request)
    checked = data.checked().first()
    problem = checked["reason"] or (checked["obstacle"] and checked["obstacle"]["message"])
    if problem:
        raise ValueError(f"can't relabel with file {train_file} and label {label!r}: {problem}")
    scored = run_experiment(data._written(data.parsed(), "parsed"), checked).predictions
    work = fs.fresh_dir(spark, "relabel_file")
    file_id = F.lit(test_file or train_file).cast("bigint").alias("file_id")
    text = labeled_point_text(F.col("prediction"), F.col("features")).alias("text")
    scored.select(file_id, "line_no", "prediction", "features", text).write.parquet(f"{work}/rows")
    table = spark.read.parquet(f"{work}/rows")
    table.select("text").write.text(out_dir or f"{work}/text")
    return table


def score_unlabeled_file(spark: SparkSession, base_dir: str, experiment_id: int | None = None) -> DataFrame:
    """Predictions for every row of an unlabelled test file, written as a table."""
    request, parsed = _chosen(spark, base_dir, experiment_id, "test_file_id is not null and not test_is_labelled")
    if request is None:
        return spark.createDataFrame([], "experiment_id bigint, line_no bigint, prediction double")
    out = fs.fresh_dir(spark, "score_unlabeled_file")
    eid = F.lit(request["experiment_id"]).cast("bigint").alias("experiment_id")
    run_experiment(parsed, request).predictions.select(eid, "line_no", "prediction").write.parquet(out)
    return spark.read.parquet(out)


# --- the batch entry point ------------------------------------------------------------------------

def _commit(df: DataFrame, table_dir: str, attempt: str) -> None:
    """Add rows to a table in a folder of their own. Only attempts with a row in ``results`` count."""
    df.write.parquet(f"{table_dir}/attempt={attempt}")


def _recorded(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    schema = f"{schema}, attempt string"
    if not fs.list_dirs(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_dir)


def _results(spark: SparkSession, state: str) -> DataFrame:
    """The last record of every experiment."""
    return latest_versions(_recorded(spark, f"{state}/results", RESULT_SCHEMA), "experiment_id", "attempt")


def _run_all(run: Callable, requests: Iterator, parallelism: int) -> None:
    """Run every request; a worker that is done takes the next one, however long the others need."""
    turn, end = Lock(), object()

    def work(_) -> None:
        while True:
            with turn:
                request = next(requests, end)
            if request is end:
                return
            run(request)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(work, range(parallelism)))


def _record(spark: SparkSession, state: str, trained: list) -> None:
    """Work out and write the results of trained requests, given with the attempts that scored them."""
    attempt, key = _new_attempt(), "experiment_id"
    requests = [request for request, _ in trained]
    scores = spark.read.schema(SCORE_SCHEMA).parquet(*[f"{state}/scores/attempt={scored}" for _, scored in trained])

    def of(chosen: Callable) -> DataFrame:
        return scores.where(F.col(key).isin([r[key] for r in requests if chosen(r)]))

    classes = cls.usable_pairs(of(lambda r: r["algorithm"] in CLASSIFIERS))
    values = cls.usable_pairs(of(lambda r: r["algorithm"] not in CLASSIFIERS))
    _commit(cls.confusion_cells(classes, [key]), f"{state}/cells", attempt)
    cells = spark.read.schema(CELL_SCHEMA).parquet(f"{state}/cells/attempt={attempt}")
    unlabelled = of(lambda r: r["test_file_id"] is not None and not r["test_is_labelled"])
    _commit(unlabelled.select(key, "line_no", "prediction"), f"{state}/predictions", attempt)
    _commit(_params_rows(spark, requests), f"{state}/params", attempt)
    counts = _rows(spark, RESULT_SCHEMA, [r.asDict() for r in requests]).select(key, "status", "reason", "n_train", "n_test")
    results = counts.join(_class_metrics(cells, key), key, "left").join(_value_metrics(values, key), key, "left")
    _commit(results, f"{state}/results", attempt)


def experiment_batch(
    spark: SparkSession, base_dir: str, state_dir: str | None = None, parallelism: int | None = None
) -> DataFrame:
    """Run every submitted experiment once and record results, rejections, confusion cells,
    settings and unlabelled predictions under ``state_dir``.

    Each call takes up the requests that haven't run yet, so it goes on after a stop and picks up
    requests and files that came since. A request that its own settings or data keep from
    training gets its row counts and an entry in ``errors``. Such requests and rejected ones are
    checked again by each call, and recorded anew once the outcome differs. Any other trouble is
    retried once, then left for the next call; until then its row has counts but no metrics.
    Experiments run as concurrent Spark jobs and don't stop each other. Each writes its scored test
    rows; the results of many are then worked out together.
    """
    state = state_dir or fs.stable_dir(spark, "experiment_batch", base_dir)
    columns = [c.split()[0] for c in RESULT_SCHEMA.split(", ")]
    requests = read_table(spark, base_dir, "experiments")
    known = _results(spark, state)
    untrained = _recorded(spark, f"{state}/errors", ERROR_SCHEMA).select("experiment_id", "attempt")
    ran = known.where("status = 'ok'").join(untrained, ["experiment_id", "attempt"], "left_anti")
    todo = requests.join(ran, "experiment_id", "left_anti")
    if todo.isEmpty():
        return known.select(columns)
    data = ExperimentData(spark, base_dir, requests=todo)
    checked = data.checked()
    unmeasured = checked.select([c if c in checked.columns else F.lit(None).cast("double").alias(c) for c in columns])
    stuck = checked.where("obstacle is not null").select("experiment_id", "obstacle.reason", "obstacle.message")
    closed = checked.where("status = 'rejected' or obstacle is not null").select("experiment_id")
    changed = data._written(unmeasured.join(closed, "experiment_id", "left_semi").subtract(known.select(columns)), "changed")
    if not changed.isEmpty():
        first = _new_attempt()
        _commit(stuck.join(changed, "experiment_id", "left_semi"), f"{state}/errors", first)
        _commit(changed, f"{state}/results", first)
    parsed = data.parsed_by_file()
    trained, turn = [], Lock()

    def twice(work: Callable, requests: list) -> None:
        """Do the work, if need be again; what stops it then is noted for these requests."""
        for last in (False, True):
            try:
                return work()
            except Exception as exc:  # one experiment's trouble must not stop the others
                if last:
                    trouble = [{"experiment_id": r["experiment_id"], "reason": "interrupted", "message": str(exc)} for r in requests]
                    _commit(_rows(spark, ERROR_SCHEMA, trouble), f"{state}/errors", _new_attempt())

    def record(least: int) -> None:
        with turn:
            group = trained[:] if len(trained) >= least else []
            del trained[:len(group)]
        if group:
            twice(lambda: _record(spark, state, group), [request for request, _ in group])

    def run_one(request) -> None:
        def train() -> None:
            attempt = request["scored"] or _new_attempt()
            if not request["scored"]:
                own = F.lit(request["experiment_id"]).cast("bigint").alias("experiment_id")
                _commit(train_and_score(parsed, request).select(own, "line_no", "label", "prediction"), f"{state}/scores", attempt)
            with turn:
                trained.append((request, attempt))

        twice(train, [request])
        record(RECORDED_TOGETHER)

    parallelism = parallelism or min(16, max(2, spark.sparkContext.defaultParallelism))
    ready = checked.where("status = 'ok' and obstacle is null")
    # An earlier call may have scored all test rows of a request and stopped before it wrote the results.
    scored = _recorded(spark, f"{state}/scores", SCORE_SCHEMA).groupBy("experiment_id", "attempt").agg(F.count("*").alias("n_test"))
    scored = scored.groupBy("experiment_id", "n_test").agg(F.max("attempt").alias("scored"))
    # In the order of their ids, large forests are spread among small ones, so that few fill the memory at once.
    queue = ready.join(scored, ["experiment_id", "n_test"], "left").orderBy("experiment_id")
    _run_all(run_one, queue.toLocalIterator(), parallelism)
    record(1)
    done = _results(spark, state).select(columns)
    waiting = unmeasured.join(ready, "experiment_id", "left_semi").join(done.where("status = 'ok'"), "experiment_id", "left_anti")
    return done.join(waiting, "experiment_id", "left_anti").union(waiting)


def _new_attempt() -> str:
    """A name that sorts behind those of earlier attempts."""
    return f"run-{time.time_ns():020d}-{uuid.uuid4().hex}"


def experiment_confusion_cells(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Test rows per actual and predicted class of every classification experiment, as recorded by
    the batch, which first runs what it has not run yet."""
    state = state_dir or fs.stable_dir(spark, "experiment_batch", base_dir)
    experiment_batch(spark, base_dir, state)
    cells = _recorded(spark, f"{state}/cells", CELL_SCHEMA)
    return cells.join(_results(spark, state).select("experiment_id", "attempt"), ["experiment_id", "attempt"]).drop("attempt")


def experiment_report(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Test error, precision, AUC and the square confusion table of every classification experiment.

    ``classes`` holds all labels and predictions that occur; ``confusion`` has a row for each actual
    class and in it the count of each predicted one, both in that order.
    """
    state = state_dir or fs.stable_dir(spark, "experiment_batch", base_dir)
    cells = experiment_confusion_cells(spark, base_dir, state)
    tables = cells.groupBy("experiment_id").agg(
        F.array_sort(F.array_union(F.collect_set("label"), F.collect_set("prediction"))).alias("classes"),
        F.map_from_entries(F.collect_list(F.struct(F.struct("label", "prediction"), "n"))).alias("counts"),
    )

    def count(label: Column, prediction: Column) -> Column:
        pair = F.struct(label.alias("label"), prediction.alias("prediction"))
        return F.coalesce(F.try_element_at("counts", pair), F.lit(0).cast("bigint"))

    square = F.transform("classes", lambda a: F.transform("classes", lambda p: count(a, p)))
    requests = read_table(spark, base_dir, "experiments").dropDuplicates(["experiment_id"])
    labelled = requests.where("test_file_id is null or coalesce(test_labeled, true)")
    used = _recorded(spark, f"{state}/params", PARAMS_SCHEMA).where(F.col("algorithm").isin(*CLASSIFIERS))
    return (
        _results(spark, state)
        .join(used.select("experiment_id", "attempt", "algorithm"), ["experiment_id", "attempt"])
        .join(labelled.select("experiment_id", F.trim("label_name").alias("label_name")), "experiment_id")
        .join(tables, "experiment_id", "left")
        .select(
            "experiment_id", "algorithm", "label_name", "n_test", "test_error", "precision", "auc",
            F.coalesce("classes", F.array().cast("array<double>")).alias("classes"),
            F.coalesce(square, F.array().cast("array<array<bigint>>")).alias("confusion"),
        )
    )


# --- reference SQL (DuckDB) for the request-level jobs ------------------------------------------

def _menu_case_sql(col: str) -> str:
    key = rf"lower(regexp_replace(regexp_replace({col}, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))"
    whens = " ".join(f"WHEN '{n.lower()}' THEN '{n}'" for n in MENU)
    return f"CASE {key} {whens} END"


def _param_sql(name: str) -> str:
    return f"(list_filter(params, lambda x: x.name = '{name}'))[-1].value"


def _int_param_sql(name: str, default: int, typ: str = "INTEGER") -> str:
    v = f"trim({_param_sql(name)})"
    return (
        f"CASE WHEN len(list_filter(params, lambda x: x.name = '{name}')) = 0 THEN {default}::{typ} "
        f"WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS {typ}) END"
    )


def _text_param_sql(name: str, default: str) -> str:
    v = f"trim({_param_sql(name)})"
    return (
        f"CASE WHEN len(list_filter(params, lambda x: x.name = '{name}')) = 0 THEN {default} "
        f"WHEN {v} <> '' THEN {v} END"
    )


_FOREST_SQL = "algorithm IN ('Random Forest for Classification', 'Random Forest for Regression')"
_TREES_SQL = _FOREST_SQL[:-1] + ", 'Gradient Boosted Trees for Classification', 'Gradient Boosted Trees for Regression')"
_CLASSIFIER_SQL = "algorithm IN (" + ", ".join(f"'{n}'" for n in CLASSIFIERS) + ")"

EXPERIMENT_PARAMS_RESOLVED_SQL = f"""
WITH r AS (SELECT DISTINCT ON (experiment_id) experiment_id, params, {_menu_case_sql('algorithm')} AS algorithm
           FROM experiments)
SELECT experiment_id, algorithm,
  CASE WHEN {_FOREST_SQL} THEN {_int_param_sql('numTrees', 10)} END AS num_trees,
  CASE WHEN {_CLASSIFIER_SQL} THEN {_int_param_sql('numClasses', 2)} END AS num_classes,
  CASE WHEN {_TREES_SQL} THEN {_int_param_sql('maxDepth', 5)} END AS max_depth,
  CASE WHEN {_TREES_SQL} THEN {_int_param_sql('maxBins', 32)} END AS max_bins,
  CASE WHEN {_FOREST_SQL} THEN {_text_param_sql('impurity', "CASE WHEN algorithm = 'Random Forest for Regression' THEN 'variance' ELSE 'gini' END")} END AS impurity,
  CASE WHEN {_FOREST_SQL} THEN {_text_param_sql('featureSubsetStrategy', "'auto'")} END AS feature_subset_strategy,
  CASE WHEN {_TREES_SQL} THEN {_int_param_sql('seed', DEFAULT_SEED, 'BIGINT')} END AS seed
FROM r
"""


def _bound_sql() -> str:
    from tabular_learn.plans.files import CLASSIFIED_SQL, HEADERS_SQL

    return f"""
req AS (SELECT DISTINCT ON (experiment_id) * FROM experiments),
res AS ({EXPERIMENT_PARAMS_RESOLVED_SQL}),
h AS ({HEADERS_SQL}),
c AS ({CLASSIFIED_SQL}),
ca AS (SELECT file_id, count(*) AS n_data, count(reason) AS n_bad FROM c GROUP BY file_id),
facts AS (SELECT h.file_id, h.names, h.width, len(h.names) <> len(list_distinct(h.names)) AS dup,
                 coalesce(ca.n_data, 0) AS n_data, coalesce(ca.n_bad, 0) AS n_bad
          FROM h LEFT JOIN ca USING (file_id)),
b AS (SELECT q.experiment_id, q.train_file_id, q.test_file_id, coalesce(q.test_labeled, true) AS labelled, res.*,
             tf.file_id IS NOT NULL AS t_known, sf.file_id IS NOT NULL AS s_known,
             t.width AS t_width, t.dup AS t_dup, t.n_data AS t_n_data, t.n_bad AS t_n_bad,
             s.width AS s_width, s.dup AS s_dup, s.n_bad AS s_n_bad,
             coalesce(list_position(t.names, trim(q.label_name)), 0) - 1 AS label_pos
      FROM req q JOIN res USING (experiment_id)
      LEFT JOIN tsv_files tf ON tf.file_id = q.train_file_id
      LEFT JOIN tsv_files sf ON sf.file_id = q.test_file_id
      LEFT JOIN facts t ON t.file_id = q.train_file_id
      LEFT JOIN facts s ON s.file_id = q.test_file_id)"""


def _validation_sql() -> str:
    from tabular_learn.plans.files import TSV_SCAN_ALL_SQL

    return f"""
WITH {_bound_sql()},
parsed AS ({TSV_SCAN_ALL_SQL}),
stats AS (SELECT p.file_id, k.label_pos, min(p."values"[k.label_pos + 1]) AS lo, max(p."values"[k.label_pos + 1]) AS hi,
                 bool_and(isfinite(p."values"[k.label_pos + 1]) AND p."values"[k.label_pos + 1] = floor(p."values"[k.label_pos + 1])) AS whole
          FROM parsed p JOIN (SELECT DISTINCT train_file_id AS file_id, label_pos FROM b WHERE label_pos >= 0
                              UNION SELECT DISTINCT test_file_id, label_pos FROM b WHERE label_pos >= 0 AND test_file_id IS NOT NULL AND labelled) k
            ON k.file_id = p.file_id
          GROUP BY p.file_id, k.label_pos),
v AS (SELECT b.*, ts.lo AS t_lo, ts.hi AS t_hi, ts.whole AS t_whole, ss.lo AS s_lo, ss.hi AS s_hi, ss.whole AS s_whole
      FROM b LEFT JOIN stats ts ON ts.file_id = b.train_file_id AND ts.label_pos = b.label_pos
             LEFT JOIN stats ss ON ss.file_id = b.test_file_id AND ss.label_pos = b.label_pos AND b.labelled),
reasons AS (SELECT experiment_id, train_file_id, test_file_id, labelled, label_pos, CASE
  WHEN algorithm IS NULL THEN 'unknown_algorithm'
  WHEN NOT t_known OR (test_file_id IS NOT NULL AND NOT s_known) THEN 'missing_file'
  WHEN coalesce(t_n_bad, 0) > 0 OR coalesce(t_dup, false) OR coalesce(t_n_data, 0) = 0
       OR (test_file_id IS NOT NULL AND (coalesce(s_n_bad, 0) > 0 OR coalesce(s_dup, false))) THEN 'bad_file'
  WHEN label_pos < 0 THEN 'unknown_label'
  WHEN test_file_id IS NOT NULL AND coalesce(s_width, 0) <> t_width - CASE WHEN labelled THEN 0 ELSE 1 END THEN 'width_mismatch'
  WHEN ({_FOREST_SQL} AND (num_trees IS NULL OR num_trees < 1)) OR ({_CLASSIFIER_SQL} AND (num_classes IS NULL OR num_classes < 2)) THEN 'bad_param'
  WHEN {_CLASSIFIER_SQL} AND (coalesce(t_lo < 0 OR t_hi > num_classes - 1 OR NOT t_whole, false)
                              OR coalesce(s_lo < 0 OR s_hi > num_classes - 1 OR NOT s_whole, false)) THEN 'bad_label'
  END AS reason FROM v)
"""


EXPERIMENT_VALIDATION_SQL = _validation_sql() + """
SELECT experiment_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason FROM reasons
"""

EXPERIMENT_TRAINING_ROWS_SQL = _validation_sql() + """
SELECT r.experiment_id, p.line_no, p."values"[r.label_pos + 1] AS label,
       list_filter(p."values", lambda x, i: i <> r.label_pos + 1) AS features
FROM reasons r JOIN parsed p ON p.file_id = r.train_file_id WHERE r.reason IS NULL
"""

EXPERIMENT_TEST_ROWS_SQL = _validation_sql() + """
SELECT r.experiment_id, p.line_no,
       CASE WHEN r.labelled THEN p."values"[r.label_pos + 1] END AS label,
       CASE WHEN r.labelled THEN list_filter(p."values", lambda x, i: i <> r.label_pos + 1) ELSE p."values" END AS features
FROM reasons r JOIN parsed p ON p.file_id = r.test_file_id WHERE r.reason IS NULL AND r.test_file_id IS NOT NULL
"""

EXPERIMENT_LABEL_BALANCE_SQL = f"""
WITH t AS ({EXPERIMENT_TRAINING_ROWS_SQL}),
n AS (SELECT experiment_id, label, count(*) AS n FROM t GROUP BY ALL),
m AS (SELECT experiment_id, arg_max(label, (n, -label)) AS maj, sum(n) AS total FROM n GROUP BY experiment_id)
SELECT n.experiment_id, n.label, n.n::BIGINT AS n, n.n / m.total AS share, n.label = m.maj AS is_majority
FROM n JOIN m USING (experiment_id)
"""
