"""Momentum scoring job, which trains a model once and reuses it on later runs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.models.momentum import MomentumModel, examples
from closewatch.operators.series import get_daily_closes
from closewatch.session import materialize
from closewatch.sources import folders
from closewatch.sources.warehouse import Warehouse


def score_momentum(warehouse: Warehouse, since: date) -> DataFrame:
    """Score the momentum of every bar on or after `since`, including the outcome where known.

    Loads the model from the `momentum_model` directory. If none exists, trains one on the outcomes
    known before `since` and saves it there. To prevent data leakage, raises `ValueError` if the
    saved model may have been trained on the outcomes of the bars being scored.
    """
    spark = warehouse.spark
    path = warehouse.folder("momentum_model")
    examples_df = examples(get_daily_closes(warehouse.read("price_history")))
    if folders.exists(spark, path):
        model = MomentumModel.load(spark, path)
        if model.trained_before is None or since < model.trained_before:
            raise ValueError(f"the model in {path} may know outcomes from {since} on")
    else:
        examples_df = materialize(examples_df)
        model = MomentumModel.train(examples_df, before=since)
        model.save(spark, path)
    scored_df = model.score(examples_df.filter(F.col("bar_date") >= since))
    return scored_df.select("asset_id", "bar_date", "score", "went_up")
