"""Taking faulty salary updates out of the stored player table again."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterkit.operators.cleanse import PLAYER_KEYS
from rosterkit.operators.joins import fits_broadcast
from rosterkit.operators.merge import merge_latest
from rosterkit.plans import base
from rosterkit.plans.merging import salary_merge_sql, salary_target
from rosterkit.plans.salary_log import SalaryLog
from rosterkit.sources.parts import PartStore
from rosterkit.sources.tables import run_folder

PLAYERS = "players"
PLAYER = ", ".join(f"{c} string" for c in (*PLAYER_KEYS, "salary"))
FIRST_DATE, LAST_DATE = datetime.date(2026, 7, 13), datetime.date(2026, 7, 19)


class SalaryLedger:
    """Players as they were before any update, and the updates that count.

    Players are stored once and never rewritten. Their salaries are set when
    the table is read, from the updates in ``log``, which are few beside the
    players. So applying a batch costs as much as the batch, and withdrawing
    dates costs the same however large the table is.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = PartStore(spark, f"{root}/players")
        self.log = SalaryLog(spark, f"{root}/updates")

    def create(self, players: DataFrame) -> None:
        """Store players with the seven columns they are known by and ``salary``."""
        before = self.store.state()
        self.store.commit(before, {PLAYERS: self.store.write(players.select(*PLAYER_KEYS, "salary"))}, [])
        self.store.remove_unused()

    def read(self) -> DataFrame:
        """Players with the salary of their latest update, and those that only updates name."""
        players = self.store.read(self.store.state().parts.get(PLAYERS, ()), PLAYER)
        small = fits_broadcast(self.log.entries())
        return merge_latest(players, self.log.current(), PLAYER_KEYS, small=small)


def salary_withdrawal_job(
    spark: SparkSession, folder: str, first: datetime.date = FIRST_DATE, last: datetime.date = LAST_DATE
) -> DataFrame:
    """Apply all salary updates to the stored players, then withdraw those that
    were received from ``first`` to ``last`` (UTC)."""
    ledger = SalaryLedger(spark, run_folder(spark, "salary-ledger"))
    ledger.create(salary_target(spark, folder))
    ledger.log.append(base.salary_updates(spark, folder))
    ledger.log.withdraw(first, last)
    return ledger.read()


# --- SQL of the result (DuckDB) -------------------------------------------------

SALARY_WITHDRAWAL_JOB_SQL = salary_merge_sql(
    f"CAST(timezone('UTC', received_at) AS DATE) NOT BETWEEN '{FIRST_DATE}' AND '{LAST_DATE}'"
)
