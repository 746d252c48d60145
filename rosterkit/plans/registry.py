"""Lasting player numbers for dated player files that carry none."""

from __future__ import annotations

import datetime
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.operators.cleanse import comparable_players
from rosterkit.operators.following import DETAILS, follow_players
from rosterkit.operators.joins import keys_equal, prefixed
from rosterkit.plans.history import file_dates
from rosterkit.sources.tables import read_table, run_folder, staging_folder

PLAYERS, NUMBERS = "players", "numbers"
PLAYER = (
    "player_no long, name string, nationality string, club string, age int, score int, "
    "value decimal(20,2), salary decimal(20,2), seen_on date"
)
NUMBER = "line_id long, player_no long"
# Lines of one file that agree in these are one player; a player listed twice
# usually differs in the value.
ONE_PLAYER = ("name", "nationality", "club", "age", "score", "salary")
