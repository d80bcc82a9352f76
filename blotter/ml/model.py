"""The random-forest risk model: fit, describe, score and evaluate.

The label ``high_risk`` is a fixed function of three of the model's inputs
(density, time risk and severity), and the forest is scored on the rows it
was trained on, so the scores describe recorded incidents rather than
forecast new ones; expect accuracy near 1.

The narrow feature table is checkpointed before fitting, since the forest
makes several passes over it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from blotter.config import ForestParams
from blotter.functions.hashing import uniform01
from blotter.functions.risk import final_risk_score, positive_probability
from blotter.operators.common import broadcast_if_small, materialize
from blotter.session import input_fingerprint, path_exists, shared_root, write_once


#: Training rows per partition, and the most partitions to deal them out to.
ROWS_PER_PARTITION, MOST_PARTITIONS = 20_000, 10_000
#: Training rows that stand for all equal ones, at most. From so many different
#: rows on, each stands once.
MOST_COPIES, MANY_ROWS = 4, 1_000_000


def risk_pipeline(params: ForestParams = ForestParams()) -> Pipeline:
    """Assembler (rows with a null or NaN input are skipped) and the forest.

    District and area enter as plain ordered numbers, with no encoding.
    """
    assembler = VectorAssembler(
        inputCols=list(params.features), outputCol="features", handleInvalid="skip"
    )
    forest = RandomForestClassifier(
        labelCol=params.label,
        featuresCol="features",
        weightCol="weight",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        seed=params.seed,
        maxMemoryInMB=params.max_memory_mb,
        cacheNodeIds=params.cache_node_ids,
        checkpointInterval=10,
    )
    return Pipeline(stages=[assembler, forest])


def model_input(features: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """The columns the model reads, cast to double, and a weight, checkpointed.

    Hours, weekdays, months, districts and areas take few values, so the more
    incidents there are, the more of them have equal features. Those become at most
    ``MOST_COPIES`` rows that share their number as weight: enough for each
    tree to draw its own mix, while the forest's passes follow the variety of
    incidents, not their number. Where there are so many different rows that trees
    draw different ones anyway, copies are made only up to ``MANY_ROWS``.

    The forest draws its samples by partition and row position. Rows are
    therefore dealt out by their values, into as many partitions as their
    number asks for, and sorted there: equal rows give the same forest however
    they were stored and however many cores there are.
    """
    cols = [F.col(c).cast("double").alias(c) for c in (*params.features, params.label)]
    names = [*params.features, params.label]
    groups = materialize(features.select(*cols).groupBy(*names).agg(F.count(F.lit(1)).alias("n")))
    most = max(1, min(MOST_COPIES, MANY_ROWS // max(1, groups.count())))
    copies = F.least("n", F.lit(most))
    rows = groups.agg(F.sum(copies)).first()[0] or 0
    partitions = min(max(1, rows // ROWS_PER_PARTITION), MOST_PARTITIONS)
    weighted = groups.select(*names, (F.col("n") / copies).alias("weight"), F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("copy"))
    return materialize(weighted.drop("copy").repartition(partitions, *names).sortWithinPartitions(*names))


def fit_risk_model(features: DataFrame, params: ForestParams = ForestParams()) -> PipelineModel:
    """Fit the pipeline on every feature row (repeats included, by weight)."""
    return risk_pipeline(params).fit(model_input(features, params))


def forest_of(model: PipelineModel) -> RandomForestClassificationModel:
    return model.stages[-1]


TREE_SCHEMA = StructType(
    [
        StructField("tree", IntegerType(), False),
        StructField("depth", IntegerType(), False),
        StructField("node_count", IntegerType(), False),
    ]
)


def tree_summary(spark: SparkSession, model: PipelineModel | None) -> DataFrame:
    """One row per fitted tree: its depth (edges on the longest path) and nodes."""
    trees = forest_of(model).trees if model else []
    rows = [(i, int(t.depth), int(t.numNodes)) for i, t in enumerate(trees)]
    return spark.createDataFrame(rows, TREE_SCHEMA)


IMPORTANCE_SCHEMA = StructType(
    [StructField("feature", StringType(), False), StructField("importance", DoubleType(), False)]
)


def feature_importances(
    spark: SparkSession, model: PipelineModel | None, params: ForestParams = ForestParams()
) -> DataFrame:
    """Mean decrease in impurity per input, normalised to add up to 1; all 0
    without a model."""
    imp = forest_of(model).featureImportances.toArray() if model else [0.0] * len(params.features)
    rows = [(name, float(imp[i])) for i, name in enumerate(params.features)]
    return spark.createDataFrame(rows, IMPORTANCE_SCHEMA)


def score(model: PipelineModel | None, features: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """Add probability (of label 1; 0.0 for a model that saw only label 0, or
    without one), prediction (probability above 0.5) and risk_score =
    probability x raw score.

    Each combination of inputs goes through the trees once, however many rows
    have it; rows that lack an input are left out."""
    if model:
        inputs = list(params.features)
        kinds = model.transform(features.select(*inputs).distinct()).select(*inputs, positive_probability("probability").alias("_p"))
        scored = features.join(broadcast_if_small(materialize(kinds)), inputs)
    else:
        scored = features.withColumn("_p", F.lit(0.0))
    return scored.select(
        *features.columns,
        F.col("_p").alias("probability"),
        F.when(F.col("_p") > F.lit(0.5), F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
        final_risk_score("_p", "risk_score_raw").alias("risk_score"),
    )


def evaluate(
    spark: SparkSession,
    features: DataFrame,
    holdout: float = 0.2,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Accuracy and ROC AUC on training and held-out rows.

    Rows are split by a seeded hash of incident_id, so every copy of an
    incident falls on the same side. AUC is null on a side with one label. Rows
    of equal label and probability are counted first, and measured by their number.
    """
    keyed = features.withColumn("_u", uniform01(params.seed + 1, "incident_id"))
    train = keyed.where(F.col("_u") >= F.lit(holdout)).drop("_u")
    test = keyed.where(F.col("_u") < F.lit(holdout)).drop("_u")
    model = None if train.isEmpty() else fit_risk_model(train, params)
    rows = []
    for name, part in (("train", train), ("test", test)):
        scored = materialize(score(model, part, params).groupBy(params.label, "probability", "prediction").agg(F.count(F.lit(1)).alias("n")))
        right = F.when(F.col("prediction") == F.col(params.label), F.col("n")).otherwise(F.lit(0))
        stats = scored.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
            (F.sum(right) / F.sum("n")).alias("acc"),
            F.count_distinct(params.label).alias("labels"),
        ).collect()[0]
        auc = None
        if stats["labels"] == 2:
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol="probability", labelCol=params.label, weightCol="n", metricName="areaUnderROC"
            )
            auc = float(evaluator.evaluate(scored.withColumns({c: F.col(c).cast("double") for c in (params.label, "n")})))
        rows.append((name, int(stats["n"]), None if stats["acc"] is None else float(stats["acc"]), auc))
    schema = StructType(
        [
            StructField("split", StringType(), False),
            StructField("row_count", LongType(), False),
            StructField("accuracy", DoubleType(), True),
            StructField("auc", DoubleType(), True),
        ]
    )
    return spark.createDataFrame(rows, schema)


def model_dir(spark: SparkSession, data_path: str, params: ForestParams, tag: str = "all") -> str:
    """Where the model fitted on ``data_path`` with ``params`` is kept."""
    return f"{shared_root(spark)}/blotter-models/{input_fingerprint(spark, data_path, repr(params), tag)}"


def fitted_model(
    spark: SparkSession,
    features: DataFrame,
    data_path: str,
    params: ForestParams = ForestParams(),
    tag: str = "all",
) -> PipelineModel | None:
    """Fit once per input and settings, keeping the model in the shared folder.

    Later jobs over the same input load the stored model instead of fitting
    again, so scoring, evaluation and importances describe the same forest.
    Without any feature row there is no model, and ``None`` is returned.
    """
    path = model_dir(spark, data_path, params, tag)
    if path_exists(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    if features.isEmpty():
        return None
    model = fit_risk_model(features, params)
    write_once(spark, path, lambda staged: model.write().save(staged))
    return model
