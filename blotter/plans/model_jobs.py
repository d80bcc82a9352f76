"""Jobs around the random-forest risk model."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.config import ForestParams
from blotter.ml import model as risk_model
from blotter.operators import districts, explore
from blotter.operators import features as feature_ops
from blotter.operators.common import materialize, union_parts
from blotter.plans.inputs import clean_reports, feature_rows, prepare, read_clean_table, write_clean_table
from blotter.schema import DISTRICT_RANKING, PREDICTIONS
from blotter.session import file_system, path_exists, shared_root, work_path
from blotter.sources import csv as csv_io
from blotter.sources import outputs
from blotter.sources.tables import table_path

PARAMS = ForestParams()


def _features_and_model(spark: SparkSession, data_dir: str):
    feats = materialize(feature_rows(spark, data_dir))
    model = risk_model.fitted_model(spark, feats, table_path(data_dir, "incident_reports"), PARAMS)
    return feats, model


def _stored_or_fitted(spark: SparkSession, data_dir: str):
    """The forest alone: feature rows are computed only if none is stored."""
    return risk_model.fitted_model(spark, feature_rows(spark, data_dir), table_path(data_dir, "incident_reports"), PARAMS)


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on every feature row (kept for later jobs); one row per tree."""
    model = _stored_or_fitted(spark, data_dir)
    return risk_model.tree_summary(spark, model)


def score_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row: probability of high risk, predicted label, final risk."""
    feats, model = _features_and_model(spark, data_dir)
    return risk_model.score(model, feats, PARAMS).select(
        "incident_id", "high_risk", "risk_score_raw", "probability", "prediction", "risk_score"
    )


def train_score_incidents(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit, score every feature row and write the predictions as header CSV
    parts (replacing earlier output); returns the predictions as read back."""
    feats, model = _features_and_model(spark, data_dir)
    scored = risk_model.score(model, feats, PARAMS)
    path = out_path or work_path(spark, "predictions")
    csv_io.write_csv_parts(scored.select(*[f.name for f in PREDICTIONS.fields]), path)
    back = csv_io.read_csv_parts(spark, path, PREDICTIONS)
    return back.select("incident_id", "latitude", "longitude", "risk_score", "category", "district")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean decrease in impurity of each of the eight inputs, normalised."""
    model = _stored_or_fitted(spark, data_dir)
    return risk_model.feature_importances(spark, model, PARAMS)


def evaluate_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and ROC AUC on training rows and on held-out rows (by incident)."""
    feats = materialize(feature_rows(spark, data_dir))
    return risk_model.evaluate(spark, feats, 0.2, PARAMS)


def score_new_incidents(
    spark: SparkSession, data_dir: str, last_training_year: int = 2022, first_new_year: int = 2023
) -> DataFrame:
    """Fit on the training years with their own area densities, then score
    the new years' complete rows using only those densities.

    The training area table is stored next to the model; an area absent from
    training gets count 0 and density 0.
    """
    clean = clean_reports(spark, data_dir)
    train_rows = clean.where(F.col("year") <= F.lit(last_training_year))
    complete_train = feature_ops.drop_incomplete_features(train_rows)
    density = feature_ops.density_table(complete_train)
    feats_train = materialize(feature_ops.incident_features(train_rows, density=density))
    tag = f"until-{last_training_year}"
    model = risk_model.fitted_model(
        spark, feats_train, table_path(data_dir, "incident_reports"), PARAMS, tag
    )
    density_path = risk_model.model_dir(spark, table_path(data_dir, "incident_reports"), PARAMS, tag) + "-area-density"
    if not path_exists(spark, f"{density_path}/_SUCCESS"):
        density.write.mode("overwrite").parquet(density_path)
    stored = spark.read.parquet(density_path)
    train_max = stored.agg(F.max("area_count")).collect()[0][0] or 0
    new_rows = feature_ops.drop_incomplete_features(clean.where(F.col("year") >= F.lit(first_new_year)))
    joined = new_rows.join(
        feature_ops.broadcast_if_small(stored.select("area", "area_count")), "area", "left"
    ).withColumn("area_count", F.coalesce(F.col("area_count"), F.lit(0).cast("bigint")))
    joined = joined.withColumn(
        "density_norm",
        F.col("area_count") / F.lit(float(train_max)) if train_max else F.lit(0.0),
    )
    new_feats = feature_ops.with_risk_columns(joined).select(*feature_ops.FEATURE_TABLE_COLUMNS)
    return risk_model.score(model, new_feats, PARAMS).select(
        "incident_id", "area", "density_norm", "risk_score_raw", "risk_score"
    )


def strict_training_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and keep the forest only if no training row lacks any feature; one
    row per feature says how many do."""
    rows = feature_ops.strict_training_rows(clean_reports(spark, data_dir))
    report = materialize(feature_ops.feature_validity(rows, PARAMS.features))
    if report.first()["can_train"]:
        risk_model.fitted_model(spark, rows, table_path(data_dir, "incident_reports"), PARAMS, "strict")
    return report


def dashboard_report(
    spark: SparkSession, data_dir: str, min_risk: float = 0.3, categories: Sequence[str] | None = None, predictions_path: str | None = None
) -> DataFrame:
    """Every dashboard figure over the forest's own predictions, as one table.

    Reads the folder of predictions at ``predictions_path``; by default, they
    are made and written first. Risk threshold and categories select rows as
    the dashboard does.
    """
    if predictions_path:
        prepare(spark)
        predictions = csv_io.read_csv_parts(spark, predictions_path, PREDICTIONS)
    else:
        predictions = train_score_incidents(spark, data_dir)
    return explore.dashboard_report(explore.filter_predictions(explore.drop_incomplete_predictions(predictions), min_risk, categories))


def refresh_city_outputs(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Rebuild the clean table, the risk predictions and the district ranking in
    one run, and count what each holds.

    The three are stored together below ``out_root``, by default a folder that
    later applications over the same input find again. They replace those
    of earlier runs all at once: :func:`city_outputs` reads the newest complete run.
    """
    root = out_root or city_outputs_root(spark, data_dir)
    run = outputs.start_run(root)
    write_clean_table(spark, data_dir, f"{run}/clean_data")
    clean = read_clean_table(spark, f"{run}/clean_data")
    feats = materialize(feature_ops.incident_features(clean))
    model = risk_model.fitted_model(spark, feats, table_path(data_dir, "incident_reports"), PARAMS)
    scored = risk_model.score(model, feats, PARAMS)
    csv_io.write_csv_parts(scored.select(*[f.name for f in PREDICTIONS.fields]), f"{run}/risk_predictions")
    csv_io.write_single_csv(districts.district_risk_ranking(clean), f"{run}/area_risk_scores")
    outputs.finish_run(spark, run)
    counts = [
        df.agg(
            F.lit(name).alias("output"),
            F.count(F.lit(1)).alias("row_count"),
            (F.count_distinct("district") + F.coalesce(F.max(F.col("district").isNull().cast("int")), F.lit(0))).alias("district_count"),
        )
        for name, df in city_outputs(spark, root).items()
    ]
    return union_parts(*counts)


def city_outputs_root(spark: SparkSession, data_dir: str) -> str:
    """Where the shared outputs of the reports under ``data_dir`` are kept."""
    prepare(spark)
    _, path = file_system(spark, table_path(data_dir, "incident_reports"))
    return f"{shared_root(spark)}/blotter-city/{hashlib.sha1(path.toString().encode()).hexdigest()[:16]}"


def city_outputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The clean table, predictions and district ranking of the newest run."""
    run = outputs.latest_run(spark, root)
    return {
        "clean_data": read_clean_table(spark, f"{run}/clean_data"),
        "risk_predictions": csv_io.read_csv_parts(spark, f"{run}/risk_predictions", PREDICTIONS),
        "area_risk_scores": csv_io.read_csv_parts(spark, f"{run}/area_risk_scores", DISTRICT_RANKING),
    }
