"""Invariants of the fitted forest and its scores (sf0.001 tables)."""

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from blotter.config import ForestParams
from blotter.ml import model as risk_model
from blotter.plans import inputs

PARAMS = ForestParams(num_trees=50, max_depth=12, seed=7)


@pytest.fixture(scope="module")
def feats(spark, sf0001):
    return inputs.feature_rows(spark, sf0001).checkpoint(eager=True)


@pytest.fixture(scope="module")
def fitted(feats):
    return risk_model.fit_risk_model(feats, PARAMS)


def test_forest_shape(spark, fitted):
    trees = risk_model.tree_summary(spark, fitted).collect()
    assert len(trees) == 50
    for t in trees:
        assert 0 <= t.depth <= 12
        assert 1 <= t.node_count <= 2 ** (t.depth + 1) - 1


def test_importances_add_up(spark, fitted):
    imp = risk_model.feature_importances(spark, fitted, PARAMS).collect()
    assert [r.feature for r in imp] == list(PARAMS.features)
    assert all(r.importance >= 0 for r in imp)
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-9)


def test_scores_bounded_and_label_learned(fitted, feats):
    scored = risk_model.score(fitted, feats, PARAMS)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("risk_score") < 0) | (F.col("risk_score") > F.col("risk_score_raw"))).alias("bad"),
        F.avg((F.col("prediction") == F.col("high_risk")).cast("double")).alias("acc"),
    ).collect()[0]
    assert stats.n == feats.count() and stats.bad == 0
    assert stats.acc >= 0.99


def test_single_label_scores_zero(spark, feats):
    zero = feats.withColumn("high_risk", F.lit(0))
    m = risk_model.fit_risk_model(zero, ForestParams(num_trees=5, max_depth=3, seed=1))
    scored = risk_model.score(m, zero, ForestParams(num_trees=5, max_depth=3, seed=1))
    assert scored.where(F.col("risk_score") != 0.0).count() == 0


def test_same_seed_same_forest(spark, feats):
    small = ForestParams(num_trees=5, max_depth=4, seed=3)
    split = lambda model: risk_model.forest_of(model).toDebugString.split("\n", 1)[1]
    a = split(risk_model.fit_risk_model(feats, small))
    assert a == split(risk_model.fit_risk_model(feats, small))
    assert a == split(risk_model.fit_risk_model(feats.repartition(5).orderBy(F.rand(1)), small))


def test_evaluation_split_and_accuracy(spark, feats):
    rows = {r.split: r for r in risk_model.evaluate(spark, feats, 0.2, ForestParams(num_trees=10, max_depth=8, seed=5)).collect()}
    n = feats.count()
    assert rows["train"].row_count + rows["test"].row_count == n
    assert rows["train"].accuracy >= 0.95 and rows["test"].accuracy >= 0.9


def test_equal_rows_train_by_weight(spark):
    rows = [(*[float(k)] * len(PARAMS.features), k % 2) for k in range(3) for _ in range((100, 3, 1)[k])]
    features = spark.createDataFrame(rows, [*PARAMS.features, PARAMS.label])
    found = risk_model.model_input(features, PARAMS).groupBy("hour").agg(F.count("*").alias("n"), F.sum("weight").alias("w")).collect()
    assert {r.hour: (r.n, r.w) for r in found} == {0.0: (4, 100.0), 1.0: (3, 3.0), 2.0: (1, 1.0)}


def test_many_different_rows_train_once_each(spark, monkeypatch):
    monkeypatch.setattr(risk_model, "MANY_ROWS", 5)
    rows = [(*[float(k)] * len(PARAMS.features), k % 2) for k in range(3) for _ in range(4)]
    features = spark.createDataFrame(rows, [*PARAMS.features, PARAMS.label])
    found = risk_model.model_input(features, PARAMS).select("hour", "weight").collect()
    assert sorted(map(tuple, found)) == [(0.0, 4.0), (1.0, 4.0), (2.0, 4.0)]


class CountingModel:
    """Gives every row the same probability and counts the rows it was given."""

    def transform(self, df):
        self.rows = df.count()
        return df.withColumn("probability", array_to_vector(F.array(F.lit(0.25), F.lit(0.75))))


def test_equal_inputs_are_scored_once(spark):
    rows = [(i, *[float(i % 2)] * len(PARAMS.features), 0.5) for i in range(20)]
    features = spark.createDataFrame(rows, ["incident_id", *PARAMS.features, "risk_score_raw"])
    model = CountingModel()
    scored = risk_model.score(model, features.union(features.limit(1)), PARAMS)
    assert model.rows == 2
    assert scored.count() == 21 and scored.columns[: len(features.columns)] == features.columns
    assert {tuple(r) for r in scored.select("probability", "prediction", "risk_score").collect()} == {(0.75, 1, 0.375)}


def test_evaluation_weighs_equal_scores_by_their_number(spark):
    params = ForestParams(num_trees=3, max_depth=1, seed=3)
    rows = [(i, *[float(i % 10 > 6)] * len(PARAMS.features), int(i % 10 > 4), 0.5) for i in range(400)]
    features = spark.createDataFrame(rows, ["incident_id", *PARAMS.features, PARAMS.label, "risk_score_raw"])
    for row in risk_model.evaluate(spark, features, 0.5, params).collect():
        assert 0.7 < row.accuracy < 0.9 and 0.7 < row.auc < 0.9
    assert sum(r.row_count for r in risk_model.evaluate(spark, features, 0.5, params).collect()) == 400
