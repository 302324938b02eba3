"""Daily loads, past states of the site table, monthly retraining and sites with missing annotations."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tabular_learn.operators.features import SITE_FEATURES
from tabular_learn.operators.versions import latest_versions
from tabular_learn.plans import site_history, site_models, sites
from tests.compare import normalise


def same_rows(one, other):
    return normalise([tuple(r) for r in one.collect()]) == normalise([tuple(r) for r in other.select(*one.columns).collect()])


def site_rows(spark, rows):
    """Sites from (site_id, loaded_at, label, value), the value standing for all nine annotations."""
    made = spark.createDataFrame(rows, "site_id bigint, loaded_at string, conserved double, value double")
    return made.select("site_id", F.to_timestamp("loaded_at").alias("loaded_at"), "conserved", *[F.col("value").alias(c) for c in SITE_FEATURES])


def test_loads_in_parts_give_the_same_table_and_every_past_day_stays_readable(spark, sf0001, tmp_path):
    rows, day = sites.sites(spark, sf0001), date(2026, 3, 10)
    until = rows.where(F.col("loaded_at") < F.lit(datetime(2026, 3, 11, tzinfo=timezone.utc)))
    history = site_history.SiteHistory(spark, str(tmp_path))
    early = history.load(until)
    assert same_rows(history.read(), latest_versions(until))
    log = history.load(rows)
    assert same_rows(early.drop("folder"), log.where(F.col("load_day") <= F.lit(day)))
    assert same_rows(history.read(day), latest_versions(until)) and same_rows(history.read(), latest_versions(rows))
    assert same_rows(log.select(*site_history.LOG_COLUMNS), site_history.site_daily_loads(spark, sf0001))


def test_a_repeated_or_stopped_load_changes_nothing(spark, tmp_path):
    one = site_rows(spark, [(1, "2026-01-01 23:59:59", 1.0, 0.5), (1, "2026-01-01 23:59:59", 1.0, 0.5), (2, "2026-01-01 08:00:00", None, 0.5)])
    two = site_rows(spark, [(1, "2026-01-02 00:00:00", 1.0, None), (3, "2026-01-02 01:00:00", 0.0, 0.1)])
    history = site_history.SiteHistory(spark, str(tmp_path))
    assert history.load(one.limit(0)) is None and history.read() is None
    history.load(one)
    before = history.log.current_version()
    history.load(one)
    assert history.log.current_version() == before
    commit, history.log.commit = history.log.commit, lambda _log: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError):
        history.load(one.union(two))
    history.log.commit = commit
    assert same_rows(history.read(), latest_versions(one))
    log = history.load(one.union(two)).select(*site_history.LOG_COLUMNS)
    assert sorted(tuple(r) for r in log.collect()) == [(date(2026, 1, 1), 3, 2, 0, 2, 1), (date(2026, 1, 2), 2, 1, 1, 3, 1)]


def test_each_month_is_tested_on_its_new_sites_by_what_was_known_before(spark, tmp_path):
    start = datetime(2026, 1, 5)
    rows = [(i, str(start + timedelta(days=i % 20)), float(i % 2), float(i % 2)) for i in range(60)]
    rows += [(i, str(start + timedelta(days=31 + i % 20)), float(i % 2), float(i % 2)) for i in range(100, 130)]
    rows += [(0, "2026-02-03 00:00:00", 0.0, None)]  # no longer usable from February on
    rows += [(131, "2026-02-04 00:00:00", None, 1.0), (131, "2026-03-01 00:00:00", 1.0, 1.0)]  # labelled too late for a test
    site_rows(spark, rows).write.parquet(f"{tmp_path}/site_features.parquet")
    found = {r.month: tuple(r)[1:] for r in site_history.monthly_retraining(spark, str(tmp_path)).collect()}
    assert found == {date(2026, 1, 1): (0, 60, None, None, None), date(2026, 2, 1): (60, 30, 0.0, 0.5, 1.0)}


def test_monthly_figures_hold_the_floor_and_ignore_later_rows(spark, sf001, tmp_path):
    found = {r.month: r for r in site_history.monthly_retraining(spark, sf001).collect()}
    big = [r for r in found.values() if r.n_train >= 1000 and r.n_test >= 1000]
    assert big and all(r.test_error <= r.majority_error + 0.02 for r in big)
    until = F.lit(datetime(2026, 4, 1, tzinfo=timezone.utc))
    sites.sites(spark, sf001).where(F.col("loaded_at") < until).write.parquet(f"{tmp_path}/site_features.parquet")
    early = {r.month: r for r in site_history.monthly_retraining(spark, str(tmp_path)).collect()}
    assert early == {month: r for month, r in found.items() if month < date(2026, 4, 1)}


def test_incomplete_sites_are_all_scored_from_their_annotations_alone(spark, sf001):
    found = site_models.incomplete_site_scoring(spark, sf001)
    latest = sites.site_latest_version(spark, sf001)
    lacking = F.array_compact(F.array(*[F.when(F.col(c).isNull() | F.isnan(c), F.lit(c)) for c in SITE_FEATURES]))
    assert same_rows(found.select("site_id", "missing"), latest.select("site_id", lacking.alias("missing")).where(F.size("missing") > 0))
    scored = found.join(latest.select("site_id", "conserved"), "site_id").where("conserved is not null")
    wrong, n = scored.select(F.avg(F.when(F.col("prediction") != F.col("conserved"), 1.0).otherwise(0.0)), F.count("*")).first()
    ((label, _),) = sites.training_rows_view(spark, sf001).groupBy("label").count().orderBy(F.desc("count")).limit(1).collect()
    majority = scored.where(F.col("conserved") != label).count() / n
    assert n >= 500 and wrong <= majority + 0.02


def test_incomplete_sites_without_annotations_or_training_rows(spark, tmp_path):
    nan = float("nan")
    odd = [(1, "2026-01-01", None, None), (2, "2026-01-01", 1.0, nan), (3, "2026-01-01", 0.0, None)]
    site_rows(spark, odd).write.parquet(f"{tmp_path}/none/site_features.parquet")
    found = site_models.incomplete_site_scoring(spark, f"{tmp_path}/none").collect()
    assert sorted((r.site_id, len(r.missing), r.prediction) for r in found) == [(1, 9, None), (2, 9, None), (3, 9, None)]
    complete = [(i, "2026-01-01", float(i % 2), float(i % 2)) for i in range(10, 50)]
    site_rows(spark, odd + complete).write.parquet(f"{tmp_path}/some/site_features.parquet")
    found = site_models.incomplete_site_scoring(spark, f"{tmp_path}/some").collect()
    assert len(found) == 3 and len({r.prediction for r in found}) == 1 and found[0].prediction in (0.0, 1.0)
