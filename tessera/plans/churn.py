"""Subscriber churn: what drives it once confounders are held fixed.

Every job starts from the raw snapshot: one row per customer (repeated identical rows
kept once), the Yes/No label encoded exactly, and the number of add-on services.
Grouped rates, histograms and densities are plain group-bys; the regressions run as
MLlib's distributed IRLS; tests and trends aggregate moments on the cluster and
finish the few resulting numbers with exact tail functions.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import count_flags, encode_binary
from tessera.operators.stats import (centred_gram, chi2_upper_p, least_squares_line, normal_two_sided_p,
                                     pooled_t, student_t_p_udf, vif_from_cov)
from tessera.sources.tables import read_table, write_table

SERVICES = ["online_security", "online_backup", "device_protection", "tech_support", "streaming_tv",
            "streaming_movies"]
TERMS = ["contract_one_year", "contract_two_year", "internet_fiber_optic", "monthly_charges", "service_count"]
MODELS = {"with_charge": TERMS, "without_charge": [t for t in TERMS if t != "monthly_charges"]}
NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"  # excludes NaN, Infinity and type suffixes
Z_975 = 1.959964  # two-sided 95% normal quantile used for the Wald intervals


def customers(subscribers: DataFrame) -> DataFrame:
    """One row per customer with the encoded label and the service count.

    Rows equal in customer_id are copies, so the key alone identifies a row and the
    de-duplication shuffle only hashes the key.
    """
    return (subscribers.dropDuplicates(["customer_id"])
            .withColumn("label", encode_binary("churn"))
            .withColumn("service_count", count_flags(SERVICES)))


def model_rows(cust: DataFrame) -> DataFrame:
    """Internet customers with a label, contract and monthly charge, with term columns."""
    return (cust.where(F.col("internet_service").isin("DSL", "Fiber optic") & F.col("label").isNotNull()
                       & F.col("contract").isNotNull() & F.col("monthly_charges").isNotNull())
            .withColumn("contract_one_year", (F.col("contract") == "One year").cast("double"))
            .withColumn("contract_two_year", (F.col("contract") == "Two year").cast("double"))
            .withColumn("internet_fiber_optic", (F.col("internet_service") == "Fiber optic").cast("double"))
            .withColumn("service_count", F.col("service_count").cast("double"))
            .withColumn("label", F.col("label").cast("double")))


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers(read_table(spark, data_dir, "subscribers"))


# ----------------------------------------------------------------------------- regressions


def fit_logit(rows: DataFrame, terms: list[str]) -> dict:
    """Unpenalised logistic regression with intercept (MLlib binomial GLM, IRLS)."""
    assembled = VectorAssembler(inputCols=terms, outputCol="features").transform(rows)
    glm = GeneralizedLinearRegression(family="binomial", link="logit", regParam=0.0, maxIter=100, tol=1e-12,
                                      labelCol="label", featuresCol="features")
    model = glm.fit(assembled)
    summary = model.summary
    errors = summary.coefficientStandardErrors  # terms first, intercept last
    coefs = [float(c) for c in model.coefficients] + [float(model.intercept)]
    errors = [float(e) for e in errors]
    names = terms + ["intercept"]
    return {
        "terms": list(zip(names, coefs, errors)),
        "n": summary.numInstances,
        "log_likelihood": -summary.deviance / 2.0,
        "null_log_likelihood": -summary.nullDeviance / 2.0,
        "coefficients": dict(zip(names, coefs)),
    }


ODDS_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("model", T.StringType()), ("term", T.StringType()), ("coef", T.DoubleType()), ("std_err", T.DoubleType()),
    ("z", T.DoubleType()), ("p_value", T.DoubleType()), ("odds_ratio", T.DoubleType()),
    ("ci_low", T.DoubleType()), ("ci_high", T.DoubleType()), ("pct_change_odds", T.DoubleType())]])


def odds_ratio_rows(model: str, fit: dict) -> list[tuple]:
    out = []
    for term, coef, se in fit["terms"]:
        coef, se = float(coef), float(se)
        z = coef / se if se else None
        out.append((model, term, float(coef), float(se), z, normal_two_sided_p(z) if z is not None else None,
                    math.exp(coef), math.exp(coef - Z_975 * se), math.exp(coef + Z_975 * se),
                    100.0 * (math.exp(coef) - 1.0)))
    return out


def churn_odds_ratios(spark: SparkSession, cust: DataFrame) -> DataFrame:
    rows = model_rows(cust).cache()
    out = []
    for name, terms in MODELS.items():
        out += odds_ratio_rows(name, fit_logit(rows, terms))
    rows.unpersist()
    return spark.createDataFrame(out, ODDS_SCHEMA)


SUMMARY_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("model", T.StringType()), ("n", T.LongType()), ("log_likelihood", T.DoubleType()),
    ("null_log_likelihood", T.DoubleType()), ("pseudo_r2", T.DoubleType()), ("lr_stat", T.DoubleType()),
    ("lr_df", T.IntegerType()), ("lr_p", T.DoubleType())]])


def churn_logit_summary(spark: SparkSession, cust: DataFrame) -> DataFrame:
    rows = model_rows(cust).cache()
    out = []
    for name, terms in MODELS.items():
        fit = fit_logit(rows, terms)
        ll, ll0 = fit["log_likelihood"], fit["null_log_likelihood"]
        ll, ll0 = float(ll), float(ll0)
        stat = 2.0 * (ll - ll0)
        out.append((name, int(fit["n"]), ll, ll0, 1.0 - ll / ll0 if ll0 else None, stat, len(terms),
                    chi2_upper_p(stat, len(terms))))
    rows.unpersist()
    return spark.createDataFrame(out, SUMMARY_SCHEMA)


def attributions(rows: DataFrame, coefficients: dict, terms: list[str]) -> DataFrame:
    """Per customer and term: coef x (x - mean x), as an array column (no explode yet)."""
    means = {t: rows.select(F.avg(t)).scalar() for t in terms}
    parts = [F.struct(F.lit(t).alias("term"),
                      (F.lit(coefficients[t]) * (F.col(t) - means[t])).alias("attribution"))
             for t in terms]
    return rows.select("customer_id", F.array(*parts).alias("parts"))


def top_drivers(attr: DataFrame, k: int = 2) -> DataFrame:
    """The k terms with the largest |attribution| per customer; ties by term name."""
    ordered = F.array_sort(F.col("parts"), lambda a, b: F.when(
        F.abs(a["attribution"]) > F.abs(b["attribution"]), -1).when(
        F.abs(a["attribution"]) < F.abs(b["attribution"]), 1).when(
        a["term"] < b["term"], -1).when(a["term"] > b["term"], 1).otherwise(0))
    return (attr.select("customer_id", F.posexplode(F.slice(ordered, 1, k)).alias("pos", "p"))
            .select("customer_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("p.term").alias("term"),
                    F.col("p.attribution").alias("attribution")))


def global_importance(attr: DataFrame) -> DataFrame:
    per_term = (attr.select(F.inline("parts")).groupBy("term")
                .agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution")))
    return per_term.withColumn("rank", F.rank().over(Window.orderBy(F.desc("mean_abs_attribution"))).cast("int"))


def _with_charge_attributions(cust: DataFrame) -> DataFrame:
    rows = model_rows(cust).cache()
    fit = fit_logit(rows, MODELS["with_charge"])
    return attributions(rows, fit["coefficients"], MODELS["with_charge"])


def intervention_targets(cust: DataFrame) -> DataFrame:
    """Churn probability of each current subscriber, as is and after one change.

    The change is a one-year or two-year contract for month-to-month customers, or one more
    add-on service for those who lack one. Monthly charge is left out of the model, since it
    would move with either change.
    """
    terms = MODELS["without_charge"]
    rows = model_rows(cust)
    coef = fit_logit(rows, terms)["coefficients"]
    log_odds = sum((F.lit(coef[t]) * F.col(t) for t in terms), F.lit(coef["intercept"]))

    def probability(change: float = 0.0) -> Column:
        return 1 / (1 + F.exp(-(log_odds + F.lit(change))))

    monthly = F.col("contract") == "Month-to-month"
    return rows.where("label = 0").select(
        "customer_id", probability().alias("churn_probability"),
        F.when(monthly, probability(coef["contract_one_year"])).alias("one_year_probability"),
        F.when(monthly, probability(coef["contract_two_year"])).alias("two_year_probability"),
        F.when(F.col("service_count") < len(SERVICES), probability(coef["service_count"])).alias("added_service_probability"))


# ----------------------------------------------------------------------------- descriptive


def snapshot_clean(cust: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of the customer snapshot."""
    clean = cust.where(F.col("label").isNotNull()).select(
        "customer_id", "tenure", "contract", "internet_service", "monthly_charges",
        F.when(F.col("total_charges").rlike(NUMBER), F.col("total_charges").try_cast("double")).alias("total_charges"),
        F.col("service_count").cast("int").alias("service_count"),
        F.col("label").cast("int").alias("churn_flag"))
    quarantined = cust.where(F.col("label").isNull()).select("customer_id", "churn")
    return clean, quarantined


def rate_by_group(cust: DataFrame) -> DataFrame:
    dims = [("contract", F.col("contract"), "Month-to-month"),
            ("internet_service", F.col("internet_service"), "DSL"),
            ("service_count", F.col("service_count").cast("string"), "0")]
    stacked = cust.where(F.col("label").isNotNull()).select(
        F.col("label"), F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("level"))
                                            for d, v, _ in dims])).alias("d")).select("label", "d.*")
    grouped = (stacked.where(F.col("level").isNotNull()).groupBy("dimension", "level")
               .agg(F.count(F.lit(1)).alias("customers"), F.sum("label").cast("long").alias("churned"))
               .withColumn("churn_rate", F.col("churned") / F.col("customers")))
    baseline = F.create_map(*[x for d, _, b in dims for x in (F.lit(d), F.lit(b))])
    base_rate = F.max(F.when(F.col("level") == baseline[F.col("dimension")], F.col("churn_rate"))).over(
        Window.partitionBy("dimension"))
    return grouped.withColumn("rate_vs_baseline", F.try_divide(F.col("churn_rate"), F.when(base_rate != 0, base_rate)))


def tenure_rows(cust: DataFrame) -> DataFrame:
    return (cust.where(F.col("label").isNotNull() & F.col("tenure").isNotNull())
            .select(F.col("label").cast("int").alias("churn_flag"), "tenure"))


def retention_curve(cust: DataFrame) -> DataFrame:
    """Kaplan-Meier share of customers who stay past each month of tenure, per contract.

    Customers are first counted per contract and month, so the windows run over months.
    """
    months = (cust.where(F.col("label").isNotNull() & F.col("tenure").isNotNull() & F.col("contract").isNotNull())
              .groupBy("contract", "tenure").agg(F.count(F.lit(1)).alias("customers"), F.sum("label").cast("long").alias("churned")))
    order = Window.partitionBy("contract").orderBy("tenure")
    at_risk = months.withColumn("at_risk", F.sum("customers").over(order.rowsBetween(0, Window.unboundedFollowing)))
    stayed = F.product(1 - F.col("churned") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("contract", "tenure", "at_risk", "churned", stayed.alias("retention"))


def tenure_histogram(cust: DataFrame, width: int = 6, last_band: int = 66) -> DataFrame:
    band = F.least(F.lit(width) * F.floor(F.col("tenure") / width), F.lit(last_band)).cast("int")
    counts = tenure_rows(cust).groupBy("churn_flag", band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("customers"))
    return counts.withColumn("share", F.col("customers") / F.sum("customers").over(Window.partitionBy("churn_flag")))


def tenure_density(cust: DataFrame, grid_max: int = 72, bandwidth: float = 3.0) -> DataFrame:
    """Gaussian kernel density per label on an integer grid.

    Rows are first reduced to counts per distinct tenure, so the grid expansion is
    over distinct values, never over customers.
    """
    values = tenure_rows(cust).groupBy("churn_flag", "tenure").agg(F.count(F.lit(1)).alias("k"))
    sized = values.withColumn("n", F.sum("k").over(Window.partitionBy("churn_flag")))
    grid = sized.select("churn_flag", "tenure", "k", "n", F.explode(F.sequence(F.lit(0), F.lit(grid_max))).alias("grid"))
    z = (F.col("grid") - F.col("tenure")) / F.lit(bandwidth)
    phi = F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2 * math.pi))
    return (grid.groupBy("churn_flag", "grid")
            .agg((F.sum(F.col("k") * phi) / (F.first("n") * F.lit(bandwidth))).alias("density"))
            .select("churn_flag", F.col("grid").cast("int"), "density"))


def tenure_t_test(cust: DataFrame) -> DataFrame:
    rows = tenure_rows(cust)
    m = rows.agg(
        F.count_if(F.col("churn_flag") == 1).alias("n1"),
        F.avg(F.when(F.col("churn_flag") == 1, F.col("tenure"))).alias("mean1"),
        F.var_samp(F.when(F.col("churn_flag") == 1, F.col("tenure"))).alias("v1"),
        F.count_if(F.col("churn_flag") == 0).alias("n0"),
        F.avg(F.when(F.col("churn_flag") == 0, F.col("tenure"))).alias("mean0"),
        F.var_samp(F.when(F.col("churn_flag") == 0, F.col("tenure"))).alias("v0"))
    t, df = pooled_t(F.col("n1"), F.col("mean1"), F.col("v1"), F.col("n0"), F.col("mean0"), F.col("v0"))
    return (m.select("n1", "mean1", "n0", "mean0", t.alias("t"), df.cast("long").alias("df"))
            .withColumn("p_value", student_t_p_udf(F.col("t"), F.col("df").cast("double"))))


def service_trend(cust: DataFrame) -> DataFrame:
    rates = (cust.where(F.col("label").isNotNull() & F.col("service_count").between(1, 6))
             .groupBy("service_count").agg(F.avg("label").alias("rate"))
             .withColumn("service_count", F.col("service_count").cast("double")))
    return rates.agg(F.count(F.lit(1)).cast("int").alias("groups"), *least_squares_line("service_count", "rate"))


def churn_vif(spark: SparkSession, cust: DataFrame) -> DataFrame:
    _, _, cov = centred_gram(model_rows(cust), TERMS)
    rows = [(term, None if r2 is None else float(r2), None if vif is None else float(vif))
            for term, (r2, vif) in zip(TERMS, vif_from_cov(cov))]
    return spark.createDataFrame(rows, "term string, r2 double, vif double")


def stratified_trend(cust: DataFrame) -> DataFrame:
    rows = model_rows(cust)
    slope = F.try_divide(F.covar_samp("label", "monthly_charges"),
                         F.when(F.var_samp("monthly_charges") > 0, F.var_samp("monthly_charges")))
    per = (rows.rollup("internet_service")
           .agg(F.grouping("internet_service").alias("g"), F.count(F.lit(1)).alias("customers"),
                (F.lit(100.0) * slope).alias("slope_per_100"))
           .select(F.when(F.col("g") == 1, F.lit("ALL")).otherwise(F.col("internet_service")).alias("stratum"),
                   "customers", "slope_per_100"))
    overall = F.max(F.when(F.col("stratum") == "ALL", F.col("slope_per_100"))).over(Window.partitionBy())
    s = F.col("slope_per_100")
    reversed_ = (F.when((F.col("stratum") == "ALL") | s.isNull() | overall.isNull() | (s == 0) | (overall == 0),
                        F.lit(None).cast("boolean"))
                 .otherwise(F.signum(s) != F.signum(overall)))
    return per.withColumn("reversed", reversed_)


def retention_audiences(clean: DataFrame) -> DataFrame:
    current = clean.where(F.col("churn_flag") == 0)
    monthly = F.col("contract") == "Month-to-month"
    rules = [("early_retention", F.col("tenure").between(0, 6)),
             ("service_bundle", monthly & (F.col("internet_service") != "No") & (F.col("service_count") < 6)),
             ("contract_upgrade", monthly),
             ("fibre_quality", F.col("internet_service") == "Fiber optic")]
    matched = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return current.select("customer_id", F.explode(matched).alias("audience"))


# ----------------------------------------------------------------------------- jobs


def churn_odds_ratios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole churn study: snapshot to the odds-ratio table, written and returned."""
    return write_table(churn_odds_ratios(spark, load_customers(spark, data_dir)), "churn_odds_ratios")


def churn_logit_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_logit_summary(spark, load_customers(spark, data_dir))


def subscriber_snapshot_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, quarantined = snapshot_clean(load_customers(spark, data_dir))
    write_table(quarantined, "subscriber_quarantine")
    return write_table(clean, "subscriber_snapshot_clean")


def churn_rate_by_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_by_group(load_customers(spark, data_dir))


def tenure_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenure_histogram(load_customers(spark, data_dir))


def tenure_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenure_density(load_customers(spark, data_dir))


def tenure_t_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenure_t_test(load_customers(spark, data_dir))


def churn_service_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_trend(load_customers(spark, data_dir))


def churn_vif_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_vif(spark, load_customers(spark, data_dir))


def churn_stratified_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_trend(load_customers(spark, data_dir))


def retention_audiences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = snapshot_clean(load_customers(spark, data_dir))
    return retention_audiences(clean)


def churn_top_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_drivers(_with_charge_attributions(load_customers(spark, data_dir)))


def churn_global_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_importance(_with_charge_attributions(load_customers(spark, data_dir)))


def contract_retention_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers expected to stay past each month of tenure, per contract type."""
    return retention_curve(load_customers(spark, data_dir))


def churn_intervention_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current subscribers with their churn probability now and under each retention offer."""
    return write_table(intervention_targets(load_customers(spark, data_dir)), "churn_intervention_targets")
