"""Funnel propensity models: train, tune, register, reload, score and explain.

All models are MLlib pipelines whose preprocessing (median fill, scaling with
training statistics, one-hot categories that tolerate unseen levels) is fitted on
TRAIN rows only and saved with the model, so a reloaded model scores any row of
the feature table without the caller repeating a step. Models are registered
under a name and an alias in the catalog and reloaded from there for scoring.

Scale: fitting is distributed by MLlib (tree statistics are aggregated per
partition, then merged); the preprocessing is fitted once and the prepared rows
are persisted for the tuning trials, which run side by side as concurrent Spark
jobs. Growing trees takes thousands of short jobs, one per level, so rows are kept in no
more partitions than give each task some work and each core a task. Scoring is a narrow ``transform`` plus ``vector_to_array``, with no shuffle.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import attributions, metrics
from tessera.operators.quantiles import exact_percentiles
from tessera.plans import evaluation, funnel, prep, tiers
from tessera.sources.tables import latest_path, record_model, register_model_path, write_table

USER = funnel.USER
SCALED = ["log_total_engaged_time_seconds", "log_unique_categories_viewed", "log_avg_price_viewed",
          "log_max_item_rep_views", "item_focus_ratio", "days_in_dataset", "session_frequency_per_day",
          "view_items_per_session"]
CATEGORIES = ["device_category", "traffic_source"]
FLAGS = ["is_returning_user"]
PURCHASE_SCALED = [c for c in SCALED if c != "log_unique_categories_viewed"] + [
    "log_historical_session_count", "log_avg_items_per_cart", "log_cart_value"]

CART_MODEL = "cart_propensity"
PURCHASE_MODEL = "purchase_propensity"
ALIAS = "xgb"
SEED = 20201101
ROWS_PER_TASK = 50_000
MOST_ROWS_PER_TASK = 1_000_000

TRIAL_SCHEMA = T.StructType([
    T.StructField("trial", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("min_child", T.IntegerType()),
    T.StructField("eval_auc", T.DoubleType()),
    T.StructField("chosen", T.BooleanType()),
])


# ----------------------------------------------------------------------------- preprocessing


def median_fill(train: DataFrame, columns: Sequence[str]) -> SQLTransformer:
    """A stage that adds ``_f_<column>``: the column with its exact ``train`` median for nulls.

    A column without any value in ``train`` takes 0. The medians are saved with the stage.
    """
    rows = train.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=4) as pool:
            medians = list(pool.map(lambda c: exact_percentiles(rows, c, [0.5])[0] or 0.0, columns))
    finally:
        rows.unpersist()
    filled = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), {m!r}D) AS `_f_{c}`" for c, m in zip(columns, medians))
    return SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__")


def feature_pipeline(train: DataFrame, scaled: Sequence[str], categorical: Sequence[str],
                     passthrough: Sequence[str]) -> list:
    """Stages that turn the named input columns into one ``features`` vector.

    Numbers get a TRAIN median for nulls and TRAIN mean/deviation scaling;
    categories are indexed by frequency with one extra slot for unseen or null
    levels; flags pass through (nulls filled with the TRAIN median).
    """
    stages = []
    numeric = list(scaled) + list(passthrough)
    filled = [f"_f_{c}" for c in numeric]
    stages.append(median_fill(train, numeric))
    stages.append(VectorAssembler(inputCols=filled[:len(scaled)], outputCol="_num_raw", handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="_num_raw", outputCol="_num", withMean=True, withStd=True))
    indexed = [f"_i_{c}" for c in categorical]
    encoded = [f"_o_{c}" for c in categorical]
    if categorical:
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep",
                                    stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep", dropLast=False))
    stages.append(VectorAssembler(inputCols=["_num"] + filled[len(scaled):] + encoded, outputCol="features",
                                  handleInvalid="keep"))
    return stages


def slot_names(prepared_model: PipelineModel, scaled: Sequence[str], categorical: Sequence[str],
               passthrough: Sequence[str]) -> list[str]:
    """The source column of every slot of the ``features`` vector."""
    names = list(scaled) + list(passthrough)
    for encoder in prepared_model.stages:
        if isinstance(encoder, OneHotEncoderModel):
            # the encoder keeps one slot beyond the indexer's levels for invalid values
            for col, levels in zip(categorical, encoder.categorySizes):
                names += [col] * (levels + 1)
    return names


def positive_probability(col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col))[1]


def model_name(base: str, data_dir: str) -> str:
    """Registered name of a model trained on the tables under ``data_dir``."""
    return f"{base}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:10]}"


def save_registered(spark: SparkSession, model: PipelineModel, name: str, alias: str) -> str:
    version, path = register_model_path(spark, name, alias)
    model.save(path)
    record_model(spark, name, alias, version, path)
    return path


def load_registered(spark: SparkSession, name: str, alias: str) -> tuple[PipelineModel, str] | None:
    path = latest_path(spark, "model", name, alias)
    if path is None:
        return None
    return PipelineModel.load(path), f"{name}@{alias}:{path.rstrip('/').rsplit('/', 1)[-1]}"


def auc_of(scored: DataFrame, label: str = "label") -> float | None:
    row = metrics.roc_auc(scored.withColumn("_one", F.lit(1)), ["_one"], "score", label).first()
    return None if row is None or row["auc"] is None else float(row["auc"])


# ----------------------------------------------------------------------------- cart stage


def cart_rows(cart_table: DataFrame) -> DataFrame:
    """Training-set rows (TRAIN and EVAL) with class weights attached."""
    rows = funnel.training_set(cart_table)
    weights = prep.class_weights(rows).select("cart_label", "weight")
    # two rows, one per class
    return rows.join(F.broadcast(weights), "cart_label", "left").withColumn(
        "weight", F.coalesce(F.col("weight"), F.lit(1.0)))


def holdout_rows(cart_table: DataFrame) -> DataFrame:
    return cart_table.where((F.col("view_item_count") > 0) & (F.col("data_split_label") == "TEST_HOLDOUT"))


def trial_space(trials: int = 20, seed: int = SEED) -> list[tuple[float, int, int]]:
    """Seeded random search: learning rate log-uniform in [0.01, 0.3], depth, child size 1..10."""
    rng = np.random.default_rng(seed)
    lr = np.exp(rng.uniform(math.log(0.01), math.log(0.3), trials))
    depth = rng.choice([4, 6, 8, 10], trials)
    child = rng.integers(1, 11, trials)
    return [(round(float(a), 6), int(b), int(c)) for a, b, c in zip(lr, depth, child)]


def in_few_partitions(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK, most_rows: int = MOST_ROWS_PER_TASK) -> DataFrame:
    """Persisted ``rows`` in as many partitions as hold ``rows_per_task`` each, or in those they have if these are fewer.

    More partitions than cores only add tasks, each with a result for the driver, so beyond that
    partitions grow, up to ``most_rows``.
    """
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(1, math.ceil(count / most_rows), min(cores, math.ceil(count / rows_per_task))))


def tune_boosted(train: DataFrame, evalset: DataFrame, space: Sequence[tuple[float, int, int]],
                 parallel: int = 8, max_iter: int = 30) -> tuple[int, list]:
    """Fit one boosted model per trial on ``train``; AUC on ``evalset``; best index."""

    def fit(i_params):
        i, (lr, depth, child) = i_params
        gbt = GBTClassifier(featuresCol="features", labelCol="cart_label", weightCol="weight", maxIter=max_iter,
                            stepSize=lr, maxDepth=depth, minInstancesPerNode=child, seed=SEED)
        model = gbt.fit(train)
        scored = model.transform(evalset).select(positive_probability().alias("score"),
                                                 F.col("cart_label").alias("label"))
        return i, model, auc_of(scored)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = sorted(pool.map(fit, enumerate(space)), key=lambda r: r[0])
    best = max(results, key=lambda r: (r[2] if r[2] is not None else -1.0, -r[0]))[0]
    return best, results


def train_cart_model(spark: SparkSession, cart_table: DataFrame, name: str, trials: int = 20) -> tuple[str, DataFrame]:
    """Tune, fit and register the boosted cart model; returns (path, trial table)."""
    rows = cart_rows(cart_table)
    train = rows.where(F.col("hpo_split_col") == "TRAIN")
    prep_model = Pipeline(stages=feature_pipeline(train, SCALED, CATEGORIES, FLAGS)).fit(train)
    prepared_train = prep_model.transform(train).select("features", "cart_label", "weight").persist(
        StorageLevel.MEMORY_AND_DISK)
    prepared_eval = prep_model.transform(rows.where(F.col("hpo_split_col") == "EVAL")).select(
        "features", "cart_label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        space = trial_space(trials)
        best, results = tune_boosted(in_few_partitions(prepared_train), in_few_partitions(prepared_eval), space)
    finally:
        prepared_train.unpersist()
        prepared_eval.unpersist()
    chosen = PipelineModel(stages=[*prep_model.stages, results[best][1]])
    path = save_registered(spark, chosen, name, ALIAS)
    trial_rows = [(i, lr, d, c, auc, i == best) for (i, (lr, d, c)), (_, _, auc) in zip(enumerate(space), results)]
    trial_table = write_table(spark.createDataFrame(trial_rows, TRIAL_SCHEMA), f"{name}_trials")
    return path, trial_table


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str | F.Column]) -> DataFrame:
    """``keep`` columns plus ``score`` = positive-class probability, one row per input row."""
    return model.transform(rows).select(*keep, positive_probability().alias("score"))


def ensure_model(spark: SparkSession, name: str, alias: str, train: Callable[[], object]) -> tuple[PipelineModel, str]:
    """The registered model, trained and registered first when none exists yet."""
    found = load_registered(spark, name, alias)
    if found is None:
        train()
        found = load_registered(spark, name, alias)
    return found


def cart_model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and register the boosted cart model, reload it and score holdout visitors."""
    table = funnel.cart_feature_table(spark, data_dir)
    name = model_name(CART_MODEL, data_dir)
    train_cart_model(spark, table, name)
    model, _ = load_registered(spark, name, ALIAS)
    return score(model, holdout_rows(table), [USER, "cart_label"]).select(USER, "score", "cart_label")


def batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cart-table visitor with the registered cart model; written as a table."""
    table = funnel.cart_feature_table(spark, data_dir)
    name = model_name(CART_MODEL, data_dir)
    model, version = ensure_model(spark, name, ALIAS, lambda: train_cart_model(spark, table, name))
    scored = score(model, table, [USER]).withColumn("model_version", F.lit(version))
    return write_table(scored, f"{name}_scores")


def fit_ridge(train: DataFrame, evalset: DataFrame, scaled: Sequence[str], label: str, weight: str | None = None,
              strengths: Sequence[float] = (0.0001, 0.001, 0.01, 0.1, 1.0)) -> PipelineModel:
    """Ridge logistic regression with its preprocessing; the strength with the best AUC on ``evalset``."""
    prep_model = Pipeline(stages=feature_pipeline(train, scaled, CATEGORIES, FLAGS)).fit(train)
    prepared_train = prep_model.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
    prepared_eval = prep_model.transform(evalset)
    best = None
    try:
        for reg in strengths:
            lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0,
                                    maxIter=100)
            fitted = (lr.setWeightCol(weight) if weight else lr).fit(prepared_train)
            auc = auc_of(fitted.transform(prepared_eval).select(positive_probability().alias("score"),
                                                                F.col(label).alias("label")))
            if best is None or (auc or -1.0) > best[0]:
                best = (auc or -1.0, fitted)
    finally:
        prepared_train.unpersist()
    return PipelineModel(stages=[*prep_model.stages, best[1]])


def fit_logistic_cart(table: DataFrame) -> PipelineModel:
    """Class-weighted ridge regression on the cart table's training rows."""
    rows = cart_rows(table)
    return fit_ridge(rows.where(F.col("hpo_split_col") == "TRAIN"), rows.where(F.col("hpo_split_col") == "EVAL"),
                     SCALED, "cart_label", "weight")


def fit_forest_cart(table: DataFrame, trees: int = 100) -> PipelineModel:
    """Random forest on TRAIN rows with the minority class repeated three times."""
    train = prep.oversample_minority(funnel.training_set(table)).where(F.col("hpo_split_col") == "TRAIN")
    forest = RandomForestClassifier(featuresCol="features", labelCol="cart_label", numTrees=trees, maxDepth=8,
                                    seed=SEED)
    return Pipeline(stages=[*feature_pipeline(train, SCALED, CATEGORIES, FLAGS), forest]).fit(train)


def train_logistic_cart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted ridge logistic regression; ridge strength chosen by EVAL AUC."""
    table = funnel.cart_feature_table(spark, data_dir)
    return score(fit_logistic_cart(table), holdout_rows(table), [USER, "cart_label"]).select(USER, "score", "cart_label")


def train_forest_cart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout scores of the cart-stage random forest."""
    table = funnel.cart_feature_table(spark, data_dir)
    return score(fit_forest_cart(table), holdout_rows(table), [USER, "cart_label"]).select(USER, "score", "cart_label")


# ----------------------------------------------------------------------------- purchase stage


def purchase_inputs(table: DataFrame) -> DataFrame:
    """Purchase-model inputs; numbers null as 0, plus the log cart size and value."""
    numbers = [c for c in PURCHASE_SCALED if c not in ("log_avg_items_per_cart", "log_cart_value")]
    return table.select(
        USER, "purchase_label", "purchase_revenue", "data_split_label", *CATEGORIES,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numbers + FLAGS],
        F.log1p(F.coalesce(F.col("avg_items_per_cart").cast("double"), F.lit(0.0))).alias("log_avg_items_per_cart"),
        F.log1p(F.coalesce(F.col("cart_value").cast("double"), F.lit(0.0))).alias("log_cart_value"))


def train_purchase_model(spark: SparkSession, table: DataFrame, name: str, trees: int = 100) -> str:
    rows = purchase_inputs(table).withColumn(
        "hpo_split_col", F.when(F.col("data_split_label") == "TRAIN", "TRAIN").otherwise("OTHER"))
    train = prep.oversample_minority(rows, label="purchase_label").where(F.col("hpo_split_col") == "TRAIN")
    forest = RandomForestClassifier(featuresCol="features", labelCol="purchase_label", numTrees=trees, maxDepth=8,
                                    seed=SEED)
    model = Pipeline(stages=[*feature_pipeline(train, PURCHASE_SCALED, CATEGORIES, FLAGS), forest]).fit(train)
    path = save_registered(spark, model, name, ALIAS)
    reloaded = PipelineModel.load(path)
    scored = score(reloaded, purchase_inputs(table).where(F.col("data_split_label") != "TRAIN"),
                   ["data_split_label", "purchase_label"])
    report = metrics.roc_auc(scored.withColumnRenamed("purchase_label", "label"), ["data_split_label"])
    write_table(report, f"{name}_report")
    return path


def purchase_model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the purchase forest, reload it and score holdout visitors."""
    table = funnel.purchase_feature_table(spark, data_dir)
    name = model_name(PURCHASE_MODEL, data_dir)
    train_purchase_model(spark, table, name)
    model, _ = load_registered(spark, name, ALIAS)
    holdout = purchase_inputs(table).where(F.col("data_split_label") == "TEST_HOLDOUT")
    return score(model, holdout, [USER, "purchase_label"]).select(USER, "score", "purchase_label")


# ----------------------------------------------------------------------------- tiers per stage


def stage_report(scored: DataFrame, stage: str, mid: float = 0.6) -> DataFrame:
    """Best-F1 cut on VALIDATION, then the tier report of TEST_HOLDOUT rows."""
    cut = evaluation.best_cut_value(scored)
    if cut is None:
        raise ValueError(f"no validation scores for stage {stage}")
    holdout = scored.where(F.col(evaluation.SPLIT) == "TEST_HOLDOUT")
    report = tiers.tier_report(holdout, cut, mid * cut)
    return report.select(F.lit(stage).alias("stage"), "tier", F.lit(cut).alias("cut"), "visitors", "lost",
                         "lost_share", "natural_rate", "aov", "ceiling", "ceiling_share")


def scored_split_rows(model: PipelineModel, rows: DataFrame, label: str) -> DataFrame:
    """(visitor, score, label, split, revenue) of the VALIDATION and TEST_HOLDOUT rows."""
    judged = rows.where(F.col("data_split_label").isin("VALIDATION", "TEST_HOLDOUT"))
    return score(model, judged, [USER, F.col(label).alias("label"), F.col("data_split_label").alias(evaluation.SPLIT),
                                 "purchase_revenue"])


def stage_models(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, str, PipelineModel]]:
    """Per funnel stage: the rows its model judges, their label and the registered model."""
    cart_table = funnel.cart_feature_table(spark, data_dir)
    cart_name = model_name(CART_MODEL, data_dir)
    cart_model, _ = ensure_model(spark, cart_name, ALIAS, lambda: train_cart_model(spark, cart_table, cart_name))
    purchase_table = funnel.purchase_feature_table(spark, data_dir)
    purchase_name = model_name(PURCHASE_MODEL, data_dir)
    purchase_model, _ = ensure_model(spark, purchase_name, ALIAS,
                                     lambda: train_purchase_model(spark, purchase_table, purchase_name))
    return {"cart": (cart_table.where(F.col("view_item_count") > 0), "cart_label", cart_model),
            "purchase": (purchase_inputs(purchase_table), "purchase_label", purchase_model)}


def funnel_tier_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier tables of the cart and purchase stages from their registered models."""
    reports = [stage_report(scored_split_rows(model, rows, label), stage)
               for stage, (rows, label, model) in stage_models(spark, data_dir).items()]
    return write_table(reports[0].unionByName(reports[1]), "funnel_tier_reports")


def recovery_campaign_job(spark: SparkSession, data_dir: str, mid: float = 0.6) -> DataFrame:
    """Every lost holdout visitor of both stages with score, tier, action and test arm; written as a table."""
    lists = []
    for stage, (rows, label, model) in stage_models(spark, data_dir).items():
        scored = scored_split_rows(model, rows, label)
        cut = evaluation.best_cut_value(scored)
        if cut is None:
            raise ValueError(f"no validation scores for stage {stage}")
        lists.append(tiers.campaign(scored.where(F.col(evaluation.SPLIT) == "TEST_HOLDOUT"), stage, cut, mid * cut))
    return write_table(lists[0].unionByName(lists[1]), "recovery_campaign")


def purchase_breakeven_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What purchase-stage incentives cost, and the uplift at which they pay, per gross margin."""
    report = funnel_tier_reports_job(spark, data_dir).where("stage = 'purchase'")
    return write_table(tiers.purchase_breakeven(report), "purchase_breakeven")


# ----------------------------------------------------------------------------- attributions


def cart_attributions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(per-visitor attributions, features ranked by mean absolute attribution)."""
    table = funnel.cart_feature_table(spark, data_dir)
    name = model_name(CART_MODEL, data_dir)
    model, _ = ensure_model(spark, name, ALIAS, lambda: train_cart_model(spark, table, name))
    prep_model = PipelineModel(stages=model.stages[:-1])
    rows = prep_model.transform(table.where(F.col("view_item_count") > 0))
    slots = slot_names(prep_model, SCALED, CATEGORIES, FLAGS)
    per_visitor = attributions.attribute(rows, model.stages[-1], "features", [USER], slots)
    per_visitor = write_table(per_visitor, f"{name}_attributions")
    return per_visitor, attributions.mean_abs_importance(per_visitor)


def cart_feature_attributions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the boosted cart model ranked by mean absolute per-visitor attribution."""
    return cart_attributions(spark, data_dir)[1]
