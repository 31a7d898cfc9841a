from pyspark.ml import Pipeline, PipelineModel

from tessera.plans import models

ROWS = [(1.0, None, 0.0, "a", "x"), (None, None, 1.0, "b", None), (4.0, None, None, "c", "y"), (2.0, None, 1.0, None, "x"), (9.0, None, 1.0, "a", "x")]
SCHEMA = "spend double, never_seen double, flag double, device string, origin string"


def test_nulls_take_exact_medians_that_are_saved_with_the_model(spark, tmp_path):
    train = spark.createDataFrame(ROWS, SCHEMA)
    stages = models.feature_pipeline(train, ["spend", "never_seen"], ["device", "origin"], ["flag"])
    Pipeline(stages=stages).fit(train).save(str(tmp_path / "inputs"))
    empty = spark.createDataFrame([(None, None, None, "new level", None)], SCHEMA)
    row = PipelineModel.load(str(tmp_path / "inputs")).transform(empty).first()
    assert (row["_f_spend"], row["_f_never_seen"], row["_f_flag"]) == (3.0, 0.0, 1.0)


def test_every_vector_slot_is_named_after_its_column(spark):
    train = spark.createDataFrame(ROWS, SCHEMA)
    inputs = ["spend", "never_seen"], ["device", "origin"], ["flag"]
    prepared = Pipeline(stages=models.feature_pipeline(train, *inputs)).fit(train)
    names = models.slot_names(prepared, *inputs)
    out = prepared.transform(train)
    attributes = out.schema["features"].metadata["ml_attr"]["attrs"]
    by_slot = {a["idx"]: a["name"] for kind in attributes.values() for a in kind}
    assert len(names) == out.first()["features"].size
    assert all(names[i] in name for i, name in by_slot.items() if name.startswith("_o_"))
