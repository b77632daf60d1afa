"""An additive model: a global mean plus one effect for the level of each factor.

Factors are backfitted, each on the residuals of the others, and the effects of rare levels are shrunk towards zero;
see Koren, "Factor in the Neighbors" (2010), on baseline estimates. Effects are stored as DataFrames and applied with
joins, so factors can have any cardinality. Unseen levels have an effect of zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from orderloom.functions.money import coalesce_zero
from orderloom.sources.scratch import materialize


@dataclass(frozen=True)
class AdditiveModel:
    mean: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target_col: str,
        shrinkage: Mapping[str, float],
        fallback: float,
        sweeps: int = 1,
    ) -> AdditiveModel:
        """Fit ``target_col``. ``shrinkage`` maps each factor to the sample size at which a level's effect is halved.

        If the training set is empty, the model predicts ``fallback``.
        """
        group_stats = materialize(
            train_df.groupBy(*shrinkage).agg(
                count("*").alias("n"), F.sum(target_col).alias("total")
            )
        )
        (mean,) = group_stats.agg(
            coalesce(F.sum("total") / F.sum("n"), lit(fallback))
        ).first()
        residual_sum = F.sum(col("total") - col("n") * col("explained"))
        effects: dict[str, DataFrame] = {}
        for factor in list(shrinkage) * sweeps:
            partial_model = cls(
                mean,
                {
                    name: effect_df
                    for name, effect_df in effects.items()
                    if name != factor
                },
            )
            by_level = partial_model.predict(group_stats, "explained").groupBy(factor)
            effects[factor] = materialize(
                by_level.agg(
                    (residual_sum / (F.sum("n") + shrinkage[factor])).alias("effect")
                )
            )
        return cls(mean, effects)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. ``df`` must contain the factor columns."""
        predictions = df.withColumn(output_col, lit(self.mean))
        for factor, effect_df in self.effects.items():
            predictions = predictions.join(effect_df, factor, "left")
            predictions = predictions.select(
                *df.columns,
                (col(output_col) + coalesce_zero("effect")).alias(output_col),
            )
        return predictions

    def save(self, spark: SparkSession, path: str) -> None:
        spark.range(1, numPartitions=1).select(
            lit(self.mean).alias("mean")
        ).write.parquet(f"{path}/mean")
        for factor, effect_df in self.effects.items():
            effect_df.write.parquet(f"{path}/effects/{factor}")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, factors: Sequence[str]
    ) -> AdditiveModel:
        (mean,) = spark.read.parquet(f"{path}/mean").first()
        return cls(
            mean,
            {
                factor: spark.read.parquet(f"{path}/effects/{factor}")
                for factor in factors
            },
        )
