"""Streaming jobs for reported rates, which arrive once per area and month, in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from panelcast.functions.numeric import is_finite
from panelcast.models import trees
from panelcast.operators import history, runs
from panelcast.operators.features import next_step_features
from panelcast.operators.metrics import score
from panelcast.operators.selection import last_rows
from panelcast.sources.merge_table import DEFAULT_BUCKETS, MergeTable
from panelcast.sources.storage import materialize, make_temp_folder
from panelcast.sources.tables import SCHEMAS
from panelcast.spec import AREA_MONTHS, INFLATION
from panelcast.streaming.job import UpsertJob


class ForecastMetricsJob(UpsertJob):
    """Updates accuracy metrics for issued forecasts from a stream of ``area_rates``.

    The state is a few running sums per area and model. Issued forecasts are deduplicated once at
    initialization rather than in every micro-batch.
    """

    keys = ("area_id", "model_name")
    schema = """
        area_id bigint, model_name string, n_pairs bigint, last_month date,
        mae double, rmse double, mape double"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        issued_forecasts: DataFrame,
        n_buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, folder, n_buckets)
        self._issued = materialize(
            runs.unpivot_forecasts(issued_forecasts), "issued-forecasts"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        extra_aggs = count("*").alias("n_pairs"), F.max("month_start").alias(
            "last_month"
        )
        joined_df = runs.select_actuals(stream_df).join(
            self._issued, ["area_id", "month_start"]
        )
        return score(joined_df, self.keys, *extra_aggs)


class NextForecastJob(UpsertJob):
    """Refreshes each area's one-month-ahead forecast from a stream of ``area_rates``.

    The job retains only the latest 12 rows per area and forecasts only the areas updated by each
    micro-batch. Tree models are packed once, and reads are pruned to the updated areas' buckets.
    """

    keys = ("area_id",)
    schema = "area_id bigint, month_start date, lag_1 double, mean_12 double, forecast double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tree_nodes: DataFrame,
        n_buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, folder, n_buckets)
        models_df = trees.from_table(tree_nodes)
        path = make_temp_folder(spark, "trees")
        self._models = MergeTable(
            spark, path, models_df.schema, lambda df: df, self.keys, n_buckets
        )
        self._models.replace(models_df)
        self._recent = self.stored(
            "recent", SCHEMAS["area_rates"], self._newest, "area_id"
        )

    @staticmethod
    def _newest(rates_df: DataFrame) -> DataFrame:
        deduplicated_df = rates_df.repartition("area_id").distinct()
        return last_rows(deduplicated_df, AREA_MONTHS, INFLATION.memory).drop("recency")

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(is_finite("inflation"))
        self._recent.merge(
            last_rows(valid_df, AREA_MONTHS, INFLATION.memory).drop("recency")
        )
        updated_areas_df = valid_df.select("area_id").distinct()
        features_df = next_step_features(self._recent.read(updated_areas_df))
        series_df = history.collect_history(features_df, AREA_MONTHS, INFLATION.inputs)
        series_df = series_df.join(self._models.read(updated_areas_df), "area_id")
        predictions_df = trees.predict(series_df, ["lag_1", "mean_12"])
        super().deliver(
            predictions_df.withColumnRenamed("prediction", "forecast"), batch_id
        )
