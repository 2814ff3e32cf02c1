"""Additive model fitted by backfitting: a mean plus one effect per factor (e.g. courier, restaurant).

Effects are stored as DataFrames rather than vectors, to support high-cardinality factors like users.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tiffin.operators.joins import lookup
from tiffin.storage.scratch import materialize, materialize_and_measure


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``effects`` maps each factor to a DataFrame of its levels and their ``effect``."""

    mean: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target_col: str,
        factors: Sequence[str],
        passes: int,
        shrinkage: float = 5,
    ) -> AdditiveModel:
        """Fit by backfitting: each pass sets each factor's effects to the mean partial residual.

        Every level gets ``shrinkage`` pseudo-observations with zero effect, which shrinks rare levels
        toward 0. The passes read sums pre-aggregated by level combination instead of the input rows.
        """
        aggregated_df, metrics = materialize_and_measure(
            df.groupBy(*factors).agg(
                count("*").alias("rows"), F.sum(target_col).alias("total")
            ),
            mean=expr("sum(total) / sum(rows)"),
        )
        mean, effects = metrics["mean"] or 0.0, {}
        effect_expr = expr(
            f"sum(total - rows * prediction) / (sum(rows) + {shrinkage}) AS effect"
        )
        for _ in range(passes):
            for factor in factors:
                effects.pop(factor, None)
                effect_df = (
                    cls(mean, effects)
                    .predict(aggregated_df)
                    .groupBy(factor)
                    .agg(effect_expr)
                )
                is_read_once = len(factors) == 2 and factor == factors[0]
                effects[factor] = effect_df if is_read_once else materialize(effect_df)
        return cls(mean, effects)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AdditiveModel:
        """Load a model written by :meth:`save`."""
        mean, factors = spark.read.parquet(f"{path}/summary").first()
        effects = {
            factor: spark.read.parquet(f"{path}/effects/{factor}") for factor in factors
        }
        return cls(mean, effects)

    def save(self, path: str) -> None:
        """Write the model to a new directory. The summary is written last, as the completion marker."""
        for factor, effect_df in self.effects.items():
            effect_df.write.parquet(f"{path}/effects/{factor}")
        summary_columns = (
            lit(self.mean).alias("mean"),
            lit(list(self.effects)).alias("factors"),
        )
        single_row_df = effect_df.sparkSession.range(1, numPartitions=1)
        single_row_df.select(*summary_columns).write.parquet(f"{path}/summary")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Levels not seen in training have zero effect."""
        input_columns = df.columns
        terms = [f"{self.mean!r}D"]
        for factor, effect_df in self.effects.items():
            df = lookup(df, effect_df.toDF(factor, f"{factor}_effect"), factor, "left")
            terms.append(f"coalesce({factor}_effect, 0)")
        return df.selectExpr(*input_columns, f"{' + '.join(terms)} AS prediction")
