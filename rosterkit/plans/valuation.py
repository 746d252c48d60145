"""How far each player's market value lies above or below what is usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterkit.operators.cleanse import clean_table
from rosterkit.operators.valuation import ValueModel, value_players
from rosterkit.plans import base
from rosterkit.sources.tables import run_folder


def fair_value_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Learn usual values from the player rows, store the model and apply it to them.

    The model is stored at ``model_path`` (a new folder of the shared folder
    by default). ``ValueModel.load`` reads it again, to value later files.
    """
    players = clean_table(base.player_rows(spark, folder))
    model = ValueModel.fit(players)
    if model is not None:
        model.save(spark, model_path or run_folder(spark, "value-model"))
    return value_players(players.drop("salary"), model)
