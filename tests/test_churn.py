import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.stats import chi2_upper_p, student_t_two_sided_p
from tessera.plans import churn, load_sql
from tests.oracle import assert_frames_match, duck, spark_pandas

CASES = [
    ("subscriber_snapshot_clean", churn.subscriber_snapshot_clean_job, ["customer_id"]),
    ("churn_rate_by_group", churn.churn_rate_by_group_job, ["dimension", "level"]),
    ("tenure_histogram", churn.tenure_histogram_job, ["churn_flag", "band_start"]),
    ("tenure_density", churn.tenure_density_job, ["churn_flag", "grid"]),
    ("contract_retention_curve", churn.contract_retention_curve_job, ["contract", "tenure"]),
    ("churn_service_trend", churn.churn_service_trend_job, ["groups"]),
    ("churn_stratified_trend", churn.churn_stratified_trend_job, ["stratum"]),
    ("retention_audiences", churn.retention_audiences_job, ["customer_id", "audience"]),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, job, key, folder):
    from tests.conftest import data_root
    data_dir = str(data_root() / folder)
    got = spark_pandas(job(spark, data_dir))
    want = duck(data_dir, load_sql(name))
    assert_frames_match(got, want, key, rel=1e-7, abs_=1e-9)


def _model_matrix(data_dir, terms):
    sql = load_sql("subscriber_snapshot_clean").replace(
        "SELECT customer_id, tenure", "SELECT customer_id, tenure, churn", 1)
    df = duck(data_dir, f"""
        WITH c AS ({sql})
        SELECT churn_flag AS y, (contract = 'One year')::DOUBLE AS contract_one_year,
               (contract = 'Two year')::DOUBLE AS contract_two_year,
               (internet_service = 'Fiber optic')::DOUBLE AS internet_fiber_optic,
               monthly_charges, service_count::DOUBLE AS service_count
        FROM c WHERE internet_service IN ('DSL', 'Fiber optic') AND contract IS NOT NULL
          AND monthly_charges IS NOT NULL""")
    x = np.column_stack([df[t].to_numpy(float) for t in terms] + [np.ones(len(df))])
    return x, df["y"].to_numpy(float)


def _newton(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        h = x.T @ (x * (p * (1 - p))[:, None])
        step = np.linalg.solve(h, x.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-x @ beta))
    h = x.T @ (x * (p * (1 - p))[:, None])
    return beta, np.sqrt(np.diag(np.linalg.inv(h))), float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))


def test_odds_ratios_equal_newton_fit(spark, sf001):
    got = spark_pandas(churn.churn_odds_ratios_job(spark, sf001)).set_index(["model", "term"])
    for model, terms in churn.MODELS.items():
        x, y = _model_matrix(sf001, terms)
        beta, se, _ = _newton(x, y)
        for term, b, s in zip(terms + ["intercept"], beta, se):
            row = got.loc[(model, term)]
            assert math.isclose(row["coef"], b, rel_tol=1e-6, abs_tol=1e-8)
            assert math.isclose(row["std_err"], s, rel_tol=1e-5)
            assert math.isclose(row["odds_ratio"], math.exp(b), rel_tol=1e-6)
            assert math.isclose(row["ci_low"], math.exp(b - 1.959964 * s), rel_tol=1e-5)


def test_logit_summary_equals_newton_fit(spark, sf001):
    got = spark_pandas(churn.churn_logit_summary_job(spark, sf001)).set_index("model")
    for model, terms in churn.MODELS.items():
        x, y = _model_matrix(sf001, terms)
        _, _, ll = _newton(x, y)
        pbar = y.mean()
        ll0 = len(y) * (pbar * math.log(pbar) + (1 - pbar) * math.log(1 - pbar))
        row = got.loc[model]
        assert row["n"] == len(y)
        assert math.isclose(row["log_likelihood"], ll, rel_tol=1e-8)
        assert math.isclose(row["null_log_likelihood"], ll0, rel_tol=1e-8)
        assert row["lr_df"] == len(terms)


def test_two_by_two_logit_closed_form(spark):
    # 30 of 100 exposed and 10 of 100 unexposed churn
    rows = ([(i, 1.0, 1.0) for i in range(30)] + [(100 + i, 1.0, 0.0) for i in range(70)]
            + [(200 + i, 0.0, 1.0) for i in range(10)] + [(300 + i, 0.0, 0.0) for i in range(90)])
    df = spark.createDataFrame(rows, "customer_id long, x double, label double")
    fit = churn.fit_logit(df, ["x"])
    coef = fit["coefficients"]["x"]
    se = dict((t, s) for t, _, s in fit["terms"])["x"]
    assert math.isclose(math.exp(coef), 3.8571, rel_tol=1e-4)
    assert math.isclose(se, 0.3984, rel_tol=1e-3)
    assert math.isclose(math.exp(coef - 1.959964 * se), 1.7666, rel_tol=1e-3)
    assert math.isclose(math.exp(coef + 1.959964 * se), 8.4216, rel_tol=1e-3)


def test_t_tail_known_answer():
    p = student_t_two_sided_p(31.5796, 7041)
    assert abs(p / 7.9991e-205 - 1) < 0.01
    assert math.isclose(student_t_two_sided_p(2.0, 10), 0.07338803, rel_tol=1e-6)
    assert math.isclose(student_t_two_sided_p(0.0, 5), 1.0)


def test_chi2_tail_known_answer():
    assert math.isclose(chi2_upper_p(3.841458820694124, 1), 0.05, rel_tol=1e-8)
    assert math.isclose(chi2_upper_p(11.070497693516351, 5), 0.05, rel_tol=1e-8)
    assert chi2_upper_p(2000.0, 5) < 1e-300


def test_t_test_matches_moments(spark, sf001):
    got = spark_pandas(churn.tenure_t_test_job(spark, sf001)).iloc[0]
    sql = load_sql("tenure_histogram").split("SELECT churn_flag, band_start")[0]
    m = duck(sf001, sql.replace("least(6 * (tenure // 6), 66)::INT AS band_start", "tenure AS tenure") + """
        SELECT count(*) FILTER (WHERE churn_flag = 1) AS n1, avg(tenure) FILTER (WHERE churn_flag = 1) AS mean1,
               var_samp(tenure) FILTER (WHERE churn_flag = 1) AS v1,
               count(*) FILTER (WHERE churn_flag = 0) AS n0, avg(tenure) FILTER (WHERE churn_flag = 0) AS mean0,
               var_samp(tenure) FILTER (WHERE churn_flag = 0) AS v0 FROM r""").iloc[0]
    df = m.n1 + m.n0 - 2
    s2 = ((m.n1 - 1) * m.v1 + (m.n0 - 1) * m.v0) / df
    t = (m.mean1 - m.mean0) / math.sqrt(s2 * (1 / m.n1 + 1 / m.n0))
    assert got["n1"] == m.n1 and got["df"] == df
    assert math.isclose(got["t"], t, rel_tol=1e-9)
    assert math.isclose(got["p_value"], student_t_two_sided_p(t, df), rel_tol=1e-9)


def test_vif_equals_least_squares(spark, sf001):
    got = spark_pandas(churn.churn_vif_job(spark, sf001)).set_index("term")
    x, _ = _model_matrix(sf001, churn.TERMS)
    for j, term in enumerate(churn.TERMS):
        others = np.delete(x, j, axis=1)
        beta, *_ = np.linalg.lstsq(others, x[:, j], rcond=None)
        resid = x[:, j] - others @ beta
        r2 = 1 - resid @ resid / np.sum((x[:, j] - x[:, j].mean()) ** 2)
        assert math.isclose(got.loc[term, "r2"], r2, rel_tol=1e-6)
        assert math.isclose(got.loc[term, "vif"], 1 / (1 - r2), rel_tol=1e-5)


def test_top_drivers_and_importance(spark, sf001):
    top = spark_pandas(churn.churn_top_drivers_job(spark, sf001))
    assert set(top["rank"]) == {1, 2}
    assert top.groupby("customer_id").size().eq(2).all()
    pivot = top.pivot(index="customer_id", columns="rank", values="attribution")
    assert (pivot[1].abs() >= pivot[2].abs() - 1e-12).all()
    imp = spark_pandas(churn.churn_global_importance_job(spark, sf001)).sort_values("rank")
    assert list(imp["term"]) and imp["mean_abs_attribution"].is_monotonic_decreasing


def test_total_charges_takes_only_decimal_numbers(spark):
    texts = {"12.5": 12.5, " 7 ": 7.0, ".5": 0.5, "-1e2": -100.0, " ": None, "": None, "12d": None, "3f": None, "NaN": None,
             "Infinity": None, "1,000": None, None: None}
    rows = [(i, t) for i, t in enumerate(texts)]
    flags = [F.lit("No").alias(c) for c in churn.SERVICES]
    raw = spark.createDataFrame(rows, "customer_id long, total_charges string").select(
        "*", *flags, F.lit("Yes").alias("churn"), F.lit(1).alias("tenure"), F.lit("x").alias("contract"),
        F.lit("DSL").alias("internet_service"), F.lit(1.0).alias("monthly_charges"))
    clean, _ = churn.snapshot_clean(churn.customers(raw))
    assert {rows[r["customer_id"]][1]: r["total_charges"] for r in clean.collect()} == texts


def test_intervention_targets_follow_the_newton_fit(spark, sf001):
    terms = churn.MODELS["without_charge"]
    x, y = _model_matrix(sf001, terms)
    beta, _, _ = _newton(x, y)
    got = spark_pandas(churn.churn_intervention_targets_job(spark, sf001))
    assert len(got) == (y == 0).sum() and got["customer_id"].is_unique

    def sorted_probabilities(rows):
        return np.sort(1 / (1 + np.exp(-rows @ beta)))

    stay = x[y == 0]
    one, two, services = (terms.index(t) for t in ("contract_one_year", "contract_two_year", "service_count"))
    with_service = stay[stay[:, services] < 6] + np.eye(x.shape[1])[services]
    for column, rows in (("churn_probability", stay), ("added_service_probability", with_service)):
        np.testing.assert_allclose(np.sort(got[column].dropna().to_numpy(float)), sorted_probabilities(rows), rtol=1e-6)
    logit = lambda c: np.log(got[c].astype(float) / (1 - got[c].astype(float)))
    for column, term in (("one_year_probability", one), ("two_year_probability", two)):
        change = (logit(column) - logit("churn_probability")).dropna()
        assert len(change) and np.allclose(change, beta[term], atol=1e-6)
