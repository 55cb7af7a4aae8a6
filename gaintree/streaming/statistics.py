"""Streaming jobs that maintain statistics over labeled points. State contains only aggregates, never raw points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from gaintree.functions.dates import utc_date
from gaintree.functions.entropy import class_entropy, denoise_gain
from gaintree.operators.points import filter_valid_points
from gaintree.operators.statistics import row_count_aggs
from gaintree.operators.table_search import (
    BINS_DDL,
    CLASS_STATS_DDL,
    merge_bins,
    screen,
    settle,
    explode_value_stats,
)
from gaintree.operators.tallies import class_stats_aggs
from gaintree.sources.commits import SnapshotTable, SumAggregateTable
from gaintree.sources.folders import scratch_tables
from gaintree.streaming.job import StreamJob

_VALUE_KEYS = ("bin", "feature_index", "threshold")


class DailyEntropy(StreamJob):
    """Publishes each UTC day's class balance and weighted entropy to `<folder>/days`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        ddl = "observed_date date, n_rows bigint, n_positive bigint, total_weight double, entropy double"
        self.days = SnapshotTable(spark, f"{folder}/days", ddl)

    def writer(self, points: DataFrame) -> DataStreamWriter:
        valid_df = filter_valid_points(points).filter(col("observed_at").isNotNull())
        by_class = valid_df.groupBy(
            utc_date("observed_at").alias("observed_date"), "target"
        )
        class_stats = by_class.agg(
            *row_count_aggs(), F.sum("weight").alias("class_weight")
        )
        return class_stats.writeStream.outputMode("complete").foreachBatch(
            self._publish
        )

    def _publish(self, class_stats: DataFrame, batch_id: int) -> None:
        daily_stats = class_stats.groupBy("observed_date").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_positive").alias("n_positive"),
            F.sum("class_weight").alias("total_weight"),
            class_entropy("class_weight").alias("entropy"),
        )
        self.days.publish(daily_stats, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class BestThresholds(StreamJob):
    """Publishes each feature's exact best threshold and gain, over all valid points so far, to `<folder>/best`.

    State consists of an append-only table of class statistics per distinct value and a small table of per-bin
    totals. The totals prune most bins, so only the values in the remaining candidate bins are read and rescored.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.values = SumAggregateTable(
            spark,
            f"{folder}/values",
            f"bin bigint, feature_index int, {CLASS_STATS_DDL}",
            _VALUE_KEYS,
        )
        self.bins = SnapshotTable(
            spark, f"{folder}/bins", f"{BINS_DDL}, in_doubt boolean"
        )
        self.best = SnapshotTable(
            spark, f"{folder}/best", "feature_index int, threshold double, gain double"
        )

    def writer(self, points: DataFrame) -> DataStreamWriter:
        return points.writeStream.foreachBatch(self._update)

    def _update(self, points: DataFrame, batch_id: int) -> None:
        with scratch_tables(self.spark, "thresholds") as persist:
            new_stats = persist(
                explode_value_stats(points)
                .groupBy(*_VALUE_KEYS)
                .agg(*class_stats_aggs())
            )
            self.values.add(new_stats, batch_id)
            bins = merge_bins(
                self.bins.read(batch_id).unionByName(
                    new_stats, allowMissingColumns=True
                )
            )
            self.bins.publish(screen(bins, ["feature_index"]), batch_id)

            screened_bins = self.bins.read()
            # This list is bounded by the grid size of half a million cells.
            candidate_bins = [
                str(row.bin)
                for row in screened_bins.filter("in_doubt")
                .select("bin")
                .distinct()
                .collect()
            ]
            value_stats = self.values.read(
                lambda df: df.filter(f"bin IN ({', '.join(candidate_bins) or 'NULL'})")
            )
            best_splits = settle(screened_bins, value_stats, ["feature_index"], persist)
            valid_splits = best_splits.filter(
                "left_w0 + left_w1 + right_w0 + right_w1 > 0"
            )
            gain = denoise_gain(col("gain")).alias("gain")
            self.best.publish(
                valid_splits.select("feature_index", "threshold", gain), batch_id
            )

    def result(self) -> DataFrame:
        return self.best.read()
