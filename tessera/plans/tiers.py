"""From scores to actions: value tiers, incentive economics, test design and uplift.

Holdout visitors are tiered by score; each tier's lost visitors, natural purchase
rate and order value bound what an incentive can recover. The per-tier results are
a few rows, so windows over them (shares of a total) are tiny; the visitor-level
work (tiering, action and arm assignment) is a narrow projection, and arm
assignment hashes the visitor id so it never depends on partitioning or order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import normal_quantile, unit_hash
from tessera.operators.quantiles import exact_percentiles
from tessera.plans import funnel

USER = funnel.USER
CART_POLICY = {"high": "discount_10pct", "medium": "free_shipping", "low": "none"}
MARGINS = (0.3, 0.4, 0.5)
PURCHASE_POLICY = {"high": "reminder", "medium": "free_shipping", "low": "none"}
DISCOUNT = 0.1  # share of order value given back to the high tier
SHIPPING = 6.0  # flat free-shipping cost per medium-tier order


def tier_of(score: Column, cut: float, low: float) -> Column:
    """high above ``cut``, medium from ``low`` to ``cut`` inclusive, low below."""
    return (F.when(score > F.lit(cut), "high").when(score >= F.lit(low), "medium")
            .when(score.isNotNull(), "low"))


def tiered(scored: DataFrame, cut: float, low: float) -> DataFrame:
    return scored.withColumn("tier", tier_of(F.col("score"), cut, low)).where(F.col("tier").isNotNull())


def tier_report(scored: DataFrame, cut: float = 0.35, low: float = 0.21) -> DataFrame:
    """Visitors, lost visitors, natural purchase rate, order value and revenue ceiling per tier.

    ``scored``: one row per holdout visitor with score, label and purchase_revenue.
    """
    bought = F.coalesce(F.col("purchase_revenue"), F.lit(0.0)) > 0
    per_tier = (tiered(scored, cut, low).groupBy("tier")
                .agg(F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("label") == 0).alias("lost"),
                     F.count_if(bought).alias("buyers"),
                     F.sum(F.when(bought, F.col("purchase_revenue"))).alias("_revenue")))
    everything = Window.partitionBy()
    aov = F.try_divide(F.col("_revenue").cast("double"), F.when(F.col("buyers") > 0, F.col("buyers")))
    with_aov = per_tier.withColumn("aov", aov).withColumn("ceiling", F.col("lost") * F.col("aov"))
    return with_aov.select(
        "tier", "visitors", "lost",
        F.try_divide(F.col("lost").cast("double"), F.sum("lost").over(everything)).alias("lost_share"),
        "buyers", F.try_divide(F.col("buyers").cast("double"), F.col("visitors")).alias("natural_rate"),
        "aov", "ceiling",
        F.try_divide(F.col("ceiling"), F.sum("ceiling").over(everything)).alias("ceiling_share"))


def incentive_breakeven(report: DataFrame, margins: Sequence[float] = MARGINS, discount: float = DISCOUNT,
                        shipping: float = SHIPPING) -> DataFrame:
    """Cost per person and the uplift each tier's incentive needs to pay for itself.

    high: a ``discount`` share of order value; medium: a flat ``shipping`` cost.
    """
    m = F.col("margin")
    p = F.col("natural_rate")
    aov = F.col("aov")
    cost = F.when(F.col("tier") == "high", F.lit(discount) * aov).otherwise(F.lit(shipping))
    cost = F.when(aov.isNotNull(), cost)
    uplift = F.when(F.col("tier") == "high",
                    F.when(F.lit(discount) < m, p * F.lit(discount) / (m - F.lit(discount))))
    uplift = uplift.otherwise(F.when(m * aov > F.lit(shipping), p * F.lit(shipping) / (m * aov - F.lit(shipping))))
    grid = F.explode(F.array(*[F.lit(float(x)) for x in margins]))
    return (report.where(F.col("tier").isin("high", "medium"))
            .select("tier", "natural_rate", "aov", grid.alias("margin"))
            .select("tier", "margin", "natural_rate", cost.alias("incentive_cost"),
                    (p * cost).alias("expected_subsidy"), uplift.alias("required_uplift"),
                    (p + uplift).alias("target_rate")))


def purchase_breakeven(report: DataFrame, margins: Sequence[float] = MARGINS, shipping: float = SHIPPING) -> DataFrame:
    """Cost and break-even uplift of a free reminder (high tier) and free shipping (medium tier).

    ``report``: tier, natural_rate and aov of the purchase stage. Both tiers appear at every
    margin, with null rates if the report lacks them.
    """
    offers = [(tier, float(m), action, cost) for tier, action, cost in (("high", "reminder", 0.0), ("medium", "free_shipping", shipping))
              for m in margins]
    grid = report.sparkSession.createDataFrame(offers, "tier string, margin double, action string, incentive_cost double")
    free, cost, p = F.col("incentive_cost") == 0, F.col("incentive_cost"), F.col("natural_rate")
    gain = F.col("margin") * F.col("aov") - cost
    uplift = F.when(free, 0.0).when(gain > 0, F.try_divide(p * cost, gain))
    return grid.join(report.select("tier", "natural_rate", "aov"), "tier", "left").select(
        "tier", "margin", "action", "natural_rate", "aov", "incentive_cost",
        F.when(free, 0.0).otherwise(p * cost).alias("expected_subsidy"), uplift.alias("required_uplift"),
        (p + uplift).alias("target_rate"))


def assign_actions(scored: DataFrame, cut: float = 0.35, low: float = 0.21,
                   policy: dict[str, str] | None = None) -> DataFrame:
    """The tier's retention action for every lost (label 0) tiered visitor."""
    policy = policy or CART_POLICY
    action = F.create_map(*[F.lit(x) for kv in policy.items() for x in kv])[F.col("tier")]
    return tiered(scored, cut, low).where(F.col("label") == 0).select(USER, "tier", action.alias("action"))


def campaign(scored: DataFrame, stage: str, cut: float, low: float, salt: str = "recovery-1") -> DataFrame:
    """Every lost (label 0) visitor of a funnel stage with tier, action and test arm.

    The arm is a hash of salt, stage, tier and visitor; visitors without an action have none.
    """
    policy = CART_POLICY if stage == "cart" else PURCHASE_POLICY
    action = F.create_map(*[F.lit(x) for pair in policy.items() for x in pair])[F.col("tier")]
    drawn = F.when(unit_hash(F.lit(salt), F.lit(stage), F.col("tier"), F.col(USER)) < 0.5, "control").otherwise("treatment")
    return tiered(scored, cut, low).where(F.col("label") == 0).select(
        USER, F.lit(stage).alias("stage"), "score", F.lit(cut).alias("cut"), "tier", action.alias("action"),
        F.when(action != "none", drawn).alias("arm"))


def sample_size(p0: float | None, lift: float = 0.5, alpha: float = 0.05, power: float = 0.8) -> int | None:
    """Per-arm size of a two-sided two-proportion z test, variance pooled under the null."""
    if p0 is None or p0 <= 0:
        return None
    p1 = p0 * (1 + lift)
    if p1 > 1:
        return None
    q = (p0 + p1) / 2
    za, zb = normal_quantile(1 - alpha / 2), normal_quantile(power)
    n = (za * math.sqrt(2 * q * (1 - q)) + zb * math.sqrt(p0 * (1 - p0) + p1 * (1 - p1))) ** 2 / (p1 - p0) ** 2
    return math.ceil(n - 1e-9)


POWER_SCHEMA = T.StructType([
    T.StructField("tier", T.StringType()), T.StructField("p_control", T.DoubleType()),
    T.StructField("p_treatment", T.DoubleType()), T.StructField("n_per_arm", T.LongType()),
    T.StructField("periods_needed", T.LongType())])


def experiment_power(report: DataFrame, tiers: Sequence[str] = ("high", "medium"), lift: float = 0.5,
                     alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Sample size per arm for a ``lift`` relative rise, and holdout-length periods to reach it.

    Reads the per-tier report (one row per tier) and finishes the closed-form
    sizes on the driver.
    """
    out = []
    for r in report.where(F.col("tier").isin(*tiers)).select("tier", "natural_rate", "visitors").collect():
        p0 = r["natural_rate"]
        n = sample_size(p0, lift, alpha, power)
        p1 = None if p0 is None else p0 * (1 + lift)
        periods = None if n is None or not r["visitors"] else math.ceil(2 * n / r["visitors"])
        out.append((r["tier"], p0, p1, n, periods if n is not None else None))
    return report.sparkSession.createDataFrame(out, POWER_SCHEMA)


def assign_arms(scored: DataFrame, salt: str = "cart-test-1", cut: float = 0.35, low: float = 0.21,
                tiers: Sequence[str] = ("high", "medium")) -> DataFrame:
    """Control or treatment for each lost visitor of the treated tiers.

    The arm is a hash of (salt, tier, visitor) alone, each arm with probability one half.
    """
    rows = tiered(scored, cut, low).where((F.col("label") == 0) & F.col("tier").isin(*tiers))
    u = unit_hash(F.lit(salt), F.col("tier"), F.col(USER))
    return rows.select(USER, "tier", F.when(u < 0.5, "control").otherwise("treatment").alias("arm"))


def measure_uplift(outcomes: DataFrame, z: float = 1.959964) -> DataFrame:
    """Conversion per tier and arm, and treatment minus control with a Wald interval.

    ``outcomes``: one row per assigned visitor with tier, arm and converted (0/1).
    """
    per_arm = outcomes.groupBy("tier").agg(
        F.count_if(F.col("arm") == "control").alias("n_control"),
        F.count_if((F.col("arm") == "control") & (F.col("converted") == 1)).alias("conv_control"),
        F.count_if(F.col("arm") == "treatment").alias("n_treatment"),
        F.count_if((F.col("arm") == "treatment") & (F.col("converted") == 1)).alias("conv_treatment"))
    pc = F.try_divide(F.col("conv_control").cast("double"), F.col("n_control"))
    pt = F.try_divide(F.col("conv_treatment").cast("double"), F.col("n_treatment"))
    se = F.sqrt(pc * (F.lit(1.0) - pc) / F.col("n_control") + pt * (F.lit(1.0) - pt) / F.col("n_treatment"))
    return per_arm.select(
        "tier", "n_control", "n_treatment", pc.alias("rate_control"), pt.alias("rate_treatment"),
        (pt - pc).alias("uplift"), (pt - pc - F.lit(z) * se).alias("uplift_low"),
        (pt - pc + F.lit(z) * se).alias("uplift_high"))


def trigger_audiences(non_buyers: DataFrame, q_time: float | None, q_value: float | None) -> DataFrame:
    """'returning' and 'engaged_high_cart' remarketing lists; a visitor may be in both."""
    time_high = F.col("total_engaged_time_seconds") > F.lit(q_time) if q_time is not None else F.lit(False)
    value_high = F.col("cart_value") > F.lit(q_value) if q_value is not None else F.lit(False)
    audiences = F.array(F.when(F.col("is_returning_user") == 1, F.lit("returning")),
                        F.when(time_high & value_high, F.lit("engaged_high_cart")))
    return (non_buyers.select(USER, F.explode(audiences).alias("audience"))
            .where(F.col("audience").isNotNull()))



def trigger_audiences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remarketing lists over the purchase-stage visitors who did not buy."""
    non_buyers = funnel.purchase_feature_table(spark, data_dir).where(F.col("purchase_label") == 0)
    q_time = exact_percentiles(non_buyers, "total_engaged_time_seconds", [0.75])[0]
    q_value = exact_percentiles(non_buyers, "cart_value", [0.75])[0]
    return trigger_audiences(non_buyers, q_time, q_value)
