"""Store survival models: train, compare, score candidate sites, explain and brief.

The boosted model trains on the pooled model frame (all formats) with every
store whose ``store_id`` hashes into a fixed fifth held out; the split is a
function of the id alone, so it is the same on every run and every cluster size.
Null inputs are filled with training medians inside the saved pipeline, so no
row is dropped at fit or score time. Candidate sites are scored by the reloaded
model, recommended against the format's threshold and explained by per-feature
attributions of the model's log-odds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import log1p0
from tessera.operators import attributions, metrics
from tessera.operators.backfill import backfill
from tessera.operators.boosting import boosted_trees, log_odds
from tessera.operators.spatial import nearest
from tessera.plans import sites
from tessera.plans.models import (ALIAS, SEED, in_few_partitions, load_registered, median_fill, model_name, positive_probability,
                                  save_registered)
from tessera.sources.tables import read_table, write_table

SITE_MODEL = "site_survival"
FEATURES = sites.MODEL_FEATURES
KEYS = ["county", "town", "village", "company", "format"]
# probability a candidate must exceed to be recommended, per store format
THRESHOLDS = {"convenience": 0.5, "supermarket": 0.7, "drugstore": 0.7}
SVM_ROWS_PER_TASK = 250_000
ASSERTIVE_GAP = 15.0  # score points above the cut from which the brief is assertive


def is_held_out(store_id: F.Column, folds: int = 5) -> F.Column:
    """The fixed pseudo-random fifth of stores kept out of training."""
    return F.pmod(F.xxhash64(store_id.cast("long")), F.lit(folds)) == 0


def site_stages(train: DataFrame, scale: bool) -> list:
    filled = [f"_f_{c}" for c in FEATURES]
    stages = [median_fill(train, FEATURES),
              VectorAssembler(inputCols=filled, outputCol="_raw" if scale else "features", handleInvalid="keep")]
    if scale:
        stages.append(StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True))
    return stages


def typed_frame(frame: DataFrame) -> DataFrame:
    return frame.select("store_id", *[F.col(c).cast("double").alias(c) for c in FEATURES],
                        F.col("is_operating").cast("int").alias("is_operating"))


def _held_out_report(scored: DataFrame) -> DataFrame:
    auc = metrics.roc_auc(scored, ["split"]).select("split", "auc")
    cuts = [metrics.confusion_metrics(scored, cut, ["split"]).select(
        "split", F.lit(cut).alias("cut"), "precision", "recall") for cut in (0.5, 0.7)]
    return cuts[0].unionByName(cuts[1]).join(auc, "split", "left")


def train_site_model(spark: SparkSession, frame: DataFrame, name: str) -> str:
    """Shallow, subsampled boosted trees on the training stores; saved and registered."""
    rows = typed_frame(frame)
    train = rows.where(~is_held_out(F.col("store_id")))
    gbt = GBTClassifier(featuresCol="features", labelCol="is_operating", maxDepth=4, maxIter=60, stepSize=0.1,
                        subsamplingRate=0.8, featureSubsetStrategy="0.8", minInstancesPerNode=2,
                        minInfoGain=0.0, seed=SEED)
    model = Pipeline(stages=[*site_stages(train, scale=False), gbt]).fit(train)
    path = save_registered(spark, model, name, ALIAS)
    scored = PipelineModel.load(path).transform(rows.where(is_held_out(F.col("store_id")))).select(
        positive_probability().alias("score"), F.col("is_operating").alias("label"), F.lit("held_out").alias("split"))
    write_table(_held_out_report(scored), f"{name}_report")
    return path


def site_model(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> tuple[PipelineModel, str]:
    """The registered survival model, trained first (on ``frame``, if given) when there is none yet."""
    name = model_name(SITE_MODEL, data_dir)
    found = load_registered(spark, name, ALIAS)
    if found is None:
        train_site_model(spark, sites.site_model_frame(spark, data_dir) if frame is None else frame, name)
        found = load_registered(spark, name, ALIAS)
    return found


def site_model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the survival model; score the held-out stores with the reloaded model."""
    frame = sites.site_model_frame(spark, data_dir)
    name = model_name(SITE_MODEL, data_dir)
    train_site_model(spark, frame, name)
    model, _ = load_registered(spark, name, ALIAS)
    held = typed_frame(frame).where(is_held_out(F.col("store_id")))
    return model.transform(held).select(F.col("store_id").cast("long").alias("store_id"),
                                        positive_probability().alias("probability"), "is_operating")


def one_standard_error_choice(strengths: Sequence[float], means: Sequence[float], stds: Sequence[float],
                              folds: int) -> float:
    """The strongest regularisation whose cross-validated AUC is within one standard
    error of the best; on few stores this guards against a lucky weak penalty."""
    best = max(range(len(means)), key=lambda i: means[i])
    floor = means[best] - stds[best] / folds ** 0.5
    return max(s for s, m in zip(strengths, means) if m >= floor)


def svm_margins(frame: DataFrame, strengths: Sequence[float] = (0.001, 0.01, 0.1, 1.0, 10.0), folds: int = 5) -> DataFrame:
    """Signed margin and predicted class of each held-out store from a linear SVM.

    The regularisation strength is chosen by cross-validated AUC on the training
    stores only (one-standard-error rule); held-out stores never influence it.
    """
    rows = typed_frame(frame)
    train = rows.where(~is_held_out(F.col("store_id")))
    fill, assemble, scale = site_stages(train, scale=True)
    filled = PipelineModel(stages=[fill, assemble])
    # each fit takes up to 200 short jobs: the filled rows are kept, in as few partitions as hold some work each
    kept = filled.transform(train).select("_raw", "is_operating").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prepared = in_few_partitions(kept, SVM_ROWS_PER_TASK)
        svm = LinearSVC(featuresCol="features", labelCol="is_operating", maxIter=200)
        pipeline = Pipeline(stages=[scale, svm])
        grid = ParamGridBuilder().addGrid(svm.regParam, list(strengths)).build()
        search = CrossValidator(estimator=pipeline, estimatorParamMaps=grid,
                                evaluator=BinaryClassificationEvaluator(labelCol="is_operating",
                                                                        rawPredictionCol="rawPrediction"),
                                numFolds=folds, seed=SEED, parallelism=len(strengths)).fit(prepared)
        chosen = one_standard_error_choice(strengths, search.avgMetrics, search.stdMetrics, folds)
        fitted = pipeline.fit(prepared, {svm.regParam: chosen})
    finally:
        kept.unpersist()
    model = PipelineModel(stages=[*filled.stages, *fitted.stages])
    margin = vector_to_array(F.col("rawPrediction"))[1]
    return model.transform(rows.where(is_held_out(F.col("store_id")))).select(
        F.col("store_id").cast("long").alias("store_id"), margin.alias("margin"),
        (margin > 0).cast("int").alias("predicted"), "is_operating")


def train_svm_site_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM comparison on the stores held out from every survival model."""
    return svm_margins(sites.site_model_frame(spark, data_dir))


def regularised_site_trees(frame: DataFrame, name: str) -> DataFrame:
    """Survival trees with penalties on leaves and splits, stored as table ``name`` for ``boosting.log_odds``.

    The ranking quality, precision and recall on the held-out stores go to ``<name>_report``.
    """
    rows = typed_frame(frame)
    trees = write_table(boosted_trees(rows.where(~is_held_out(F.col("store_id"))), FEATURES, "is_operating", "store_id"), name)
    held = rows.where(is_held_out(F.col("store_id")))
    scored = held.select((F.lit(1.0) / (1 + F.exp(-log_odds(trees)))).alias("score"), F.col("is_operating").alias("label"), F.lit("held_out").alias("split"))
    write_table(_held_out_report(scored), f"{name}_report")
    return trees


def site_regularised_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's own settings: shallow trees, drawn stores and features, both penalties 1; one row per node."""
    return regularised_site_trees(sites.site_model_frame(spark, data_dir), model_name("site_regularised_trees", data_dir))


def fit_site_forest(frame: DataFrame, trees: int = 200) -> PipelineModel:
    """Random forest on the training stores, with its median fill."""
    train = typed_frame(frame).where(~is_held_out(F.col("store_id")))
    forest = RandomForestClassifier(featuresCol="features", labelCol="is_operating", numTrees=trees, maxDepth=8,
                                    minInstancesPerNode=5, seed=SEED)
    return Pipeline(stages=[*site_stages(train, scale=False), forest]).fit(train)


# ----------------------------------------------------------------------------- candidate sites


VILLAGE_FILLS = ("footfall", "village_income", "village_spend", "rent_listings")
VILLAGE_VALUES = sites.HEAD_COUNTS + ["median_income", "invoice_count_index", "invoice_sales_index", "rent"]


def enrich_candidates(candidates: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Give each candidate row its village's footfall, income, spend and rent with
    the same ordered fills (and the same lookup reductions) as the store table."""
    out = candidates.withColumn("district", F.col("town")).withColumns(
        {c: F.lit(None).cast("double") for c in VILLAGE_VALUES})
    for name, on, assign, guard in sites.FILLS:
        if name in VILLAGE_FILLS:
            out = backfill(out, lookups[name], on, assign, guard)
    return out


def nearest_hotspot_of(points: DataFrame, hotspots: DataFrame) -> DataFrame:
    """(lat, lon, nearest_hotspot_m) of every distinct point."""
    distinct = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.struct("lat", "lon").alias("point"), "lat", "lon").distinct()
    right = hotspots.select(F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon"), "hotspot_id")
    return nearest(distinct, right, "point", ["hotspot_id"]).select(
        "point.lat", "point.lon", F.col("distance_m").alias("nearest_hotspot_m"))


def candidate_features(candidates: DataFrame, villages: DataFrame, hotspots: DataFrame) -> DataFrame:
    """The survival model's inputs of enriched candidate rows, measured at the village office.

    What the tables do not give stays null, but for the two logs, which take null as 0.
    """
    village = ["county", "town", "village"]
    offices = villages.select(*village, F.col("office_lat").alias("lat"), F.col("office_lon").alias("lon"))
    measured = offices.join(nearest_hotspot_of(offices, hotspots), ["lat", "lon"]).select(*village, "nearest_hotspot_m")
    own, rival = F.col("own_stores"), F.col("rival_stores")
    day, night = F.col("weekday_day").cast("long"), F.col("weekday_night").cast("long")
    return candidates.join(measured, village, "left").select(
        *KEYS, (F.col("format") == "convenience").cast("int").alias("is_convenience"),
        F.try_divide(F.col("population").cast("double"), F.lit(1) + own + rival).alias("people_per_store"),
        F.try_divide(rival.cast("double"), F.lit(1) + own).alias("competitive_pressure"),
        (day - night).alias("day_night_gap"), log1p0("rent").alias("log_rent"),
        log1p0("population").alias("log_population"), "median_income", day.alias("weekday_day"),
        "invoice_sales_index", "hotspot_count", "nearest_hotspot_m", "own_stores", "rival_stores")


def threshold_of(fmt: F.Column) -> F.Column:
    out = F.lit(None).cast("double")
    for name, cut in THRESHOLDS.items():
        out = F.when(fmt == name, F.lit(cut)).otherwise(out)
    return out


def recommend(scored: DataFrame) -> DataFrame:
    """score = 100 x probability; recommended above the format's threshold."""
    cut = threshold_of(F.col("format"))
    return scored.select(*KEYS, "probability", (F.col("probability") * 100).alias("score"),
                         F.coalesce(F.col("probability") > cut, F.lit(False)).alias("recommended"))


def candidate_site_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows of every village with every brand, written as a table."""
    enriched = enrich_candidates(sites.candidate_sites_job(spark, data_dir), sites.load_lookups(spark, data_dir))
    features = candidate_features(enriched, read_table(spark, data_dir, "village_population"),
                                  read_table(spark, data_dir, "hotspots"))
    return write_table(features, "candidate_site_features")


def candidate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    features = candidate_site_features_job(spark, data_dir)
    return features.select(*KEYS, *[F.col(c).cast("double").alias(c) for c in FEATURES])


def recommended_sites(spark: SparkSession, data_dir: str, candidates: DataFrame) -> DataFrame:
    """``candidates`` scored with the saved site model; written as a table."""
    model, _ = site_model(spark, data_dir)
    scored = model.transform(candidates).select(*KEYS, positive_probability().alias("probability"))
    return write_table(recommend(scored), "site_recommendations")


def recommend_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate site with the saved site model; written as a table."""
    return recommended_sites(spark, data_dir, candidate_rows(spark, data_dir))


# ----------------------------------------------------------------------------- explanations


def site_attributions(spark: SparkSession, data_dir: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    model, _ = site_model(spark, data_dir)
    prepared = PipelineModel(stages=model.stages[:-1]).transform(rows)
    return attributions.attribute(prepared, model.stages[-1], "features", keys, FEATURES)


def site_feature_attributions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and feature, the additive share of the model's survival log-odds."""
    frame = typed_frame(sites.site_model_frame(spark, data_dir))
    return write_table(site_attributions(spark, data_dir, frame, ["store_id"]), "site_feature_attributions")


def attribution_ratings(attributed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """1 to 5 per row and feature: five equal bands over the feature's attribution range
    (3 when the feature's attribution is constant)."""
    bounds = attributed.groupBy("feature").agg(F.min("attribution").alias("lo"), F.max("attribution").alias("hi"))
    # one row per model feature
    joined = attributed.join(F.broadcast(bounds), "feature")
    width = (F.col("hi") - F.col("lo")) / 5
    band = F.least(F.floor((F.col("attribution") - F.col("lo")) / width) + 1, F.lit(5))
    rating = F.when(F.col("hi") > F.col("lo"), band).otherwise(F.lit(3)).cast("int")
    return joined.select(*keys, "feature", "attribution", rating.alias("rating"))


def candidate_attributions(spark: SparkSession, data_dir: str, candidates: DataFrame) -> DataFrame:
    return write_table(site_attributions(spark, data_dir, candidates, KEYS), "candidate_attributions")


def site_attribution_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1 to 5 rating per candidate site and feature for the site report."""
    return attribution_ratings(candidate_attributions(spark, data_dir, candidate_rows(spark, data_dir)), KEYS)


def site_brief(recommended: DataFrame, attributed: DataFrame) -> DataFrame:
    """Per recommended site: score, the two strongest drivers and a tone from the score gap."""
    # at most one row per model feature in each site's window
    strongest = Window.partitionBy(*KEYS).orderBy(F.desc(F.abs("attribution")), "feature")
    top = (attributed.withColumn("_r", F.row_number().over(strongest)).where(F.col("_r") <= 2)
           .groupBy(*KEYS).agg(F.sort_array(F.collect_list(F.struct("_r", "feature", "attribution"))).alias("d")))
    gap = F.col("score") - threshold_of(F.col("format")) * 100
    tone = (F.when(gap <= 0, "cautious").when(gap >= ASSERTIVE_GAP, "assertive").otherwise("positive"))
    out = recommended.where(F.col("recommended")).join(top, KEYS, "left")
    return out.select(
        *KEYS, "score", F.col("d")[0]["feature"].alias("driver_1"), F.col("d")[0]["attribution"].alias("driver_1_effect"),
        F.col("d")[1]["feature"].alias("driver_2"), F.col("d")[1]["attribution"].alias("driver_2_effect"),
        tone.alias("tone"),
        F.format_string("%s %s in %s %s %s: score %.1f, led by %s and %s", F.col("company"), F.col("format"),
                        F.col("county"), F.col("town"), F.col("village"), F.col("score"),
                        F.col("d")[0]["feature"], F.col("d")[1]["feature"]).alias("summary"))


def site_brief_job(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates = candidate_rows(spark, data_dir)
    return site_brief(recommended_sites(spark, data_dir, candidates), candidate_attributions(spark, data_dir, candidates))


def site_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole study: enrich, train on pooled formats, score, recommend and explain candidates."""
    frame = sites.site_model_frame(spark, data_dir)
    train_site_model(spark, frame, model_name(SITE_MODEL, data_dir))
    candidates = candidate_rows(spark, data_dir)
    recommended = recommended_sites(spark, data_dir, candidates)
    brief = site_brief(recommended, candidate_attributions(spark, data_dir, candidates)).select(
        *KEYS, "driver_1", "driver_2", "tone")
    return recommended.join(brief, KEYS, "left")

