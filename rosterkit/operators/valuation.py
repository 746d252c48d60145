"""What players of a given age and rating are worth, learned by least squares."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The logarithm of the value is explained by the rating, the age and its square.
TERMS = ("score", "age", "age_squared")


def _terms() -> dict[str, Column]:
    age = F.col("age").cast("double")
    return {"score": F.col("score").cast("double"), "age": age, "age_squared": age * age}


@dataclass(frozen=True)
class ValueModel:
    """``ln(value) = constant + score·x + age·y + age²·z``."""

    constant: float
    score: float
    age: float
    age_squared: float

    @classmethod
    def fit(cls, players: DataFrame) -> ValueModel | None:
        """Fit to cleaned player rows with a value above 0, an age and a score.

        One pass computes means and covariances, which tasks combine, so only
        fourteen numbers reach the driver. Where the rows leave a weight open,
        as when all ages are equal, the smallest weights are taken. Without
        rows there is no model.
        """
        terms = _terms() | {"ln_value": F.ln(F.when(F.col("value") > 0, F.col("value").cast("double")))}
        names = [*terms]
        # Incomplete rows become null as a whole. A filter would read every amount several times.
        complete = reduce(lambda a, b: a & b, (F.col(n).isNotNull() for n in names))
        rows = players.select("age", "score", "value").select(*[c.alias(n) for n, c in terms.items()])
        rows = rows.select(*[F.when(complete, F.col(n)).alias(n) for n in names])
        pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
        found = rows.agg(
            F.struct(*[F.avg(n) for n in names]).alias("means"),
            F.struct(*[F.covar_pop(a, b) for a, b in pairs]).alias("covariances"),
        ).first()
        if found["means"][0] is None:
            return None
        spread = np.zeros((len(names), len(names)))
        for (a, b), value in zip(pairs, found["covariances"], strict=True):
            spread[names.index(a), names.index(b)] = spread[names.index(b), names.index(a)] = value
        # Terms are scaled to the same spread, so that small ones are not lost.
        scale = np.sqrt(np.diag(spread)[:-1])
        scale[scale == 0] = 1
        weights = np.linalg.lstsq(spread[:-1, :-1] / np.outer(scale, scale), spread[:-1, -1] / scale)[0] / scale
        means = np.array(found["means"])
        return cls(float(means[-1] - weights @ means[:-1]), *weights.tolist())

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model, replacing one stored at ``path`` before."""
        spark.createDataFrame([tuple(vars(self).values())], ", ".join(f"{n} double" for n in vars(self))).coalesce(
            1
        ).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ValueModel:
        return cls(**spark.read.schema(", ".join(f"{n} double" for n in cls.__annotations__)).json(path).first().asDict())


def value_players(players: DataFrame, model: ValueModel | None) -> DataFrame:
    """Add ``expected_value`` by the model, and ``ratio``, the value divided by it.

    ``expected_value`` is null without an age, a score or a model, and ``ratio``
    also without a value.
    """
    ln_expected = F.lit(None).cast("double")
    if model is not None:
        terms = _terms()
        ln_expected = F.lit(model.constant)
        for name in TERMS:
            ln_expected = ln_expected + F.lit(getattr(model, name)) * terms[name]
    # Dividing by multiplying never fails, even where the expected value is next to nothing.
    ratio = F.col("value").cast("double") * F.exp(-ln_expected)
    return players.select("*", F.exp(ln_expected).alias("expected_value"), ratio.alias("ratio"))
