"""Streaming inference of daily merchant loss from payments, using a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagcast.columns import DAY, LOSS, MERCHANT
from lagcast.functions.calendar import weekend_flag
from lagcast.functions.numeric import named
from lagcast.operators.daily import category_amount_aggregations, volume_measures
from lagcast.operators.pooled_forest import PooledForest
from lagcast.streaming.payments import aggregate_with_unique_cards
from lagcast.streaming.sinks import Output, RunningStream, IncrementalAggregate


def stream_merchant_predictions(
    payments: DataFrame, model_path: str, output: Output
) -> RunningStream:
    """Stream ``total_tx``, ``actual`` and ``predicted`` loss per merchant and day, rescoring as payments arrive.

    The table also stores the daily aggregates, so late payments are merged without rereading earlier ones.
    """
    model = PooledForest.load(payments.sparkSession, model_path)
    keys = (MERCHANT, DAY)
    measures = {**volume_measures(), **category_amount_aggregations()}
    daily_aggregate = IncrementalAggregate(
        "merchant_predictions",
        keys,
        dict.fromkeys([*measures, "unique_cards"], F.sum),
        time_key=DAY,
    )

    def merge_batch(batch_df: DataFrame, commit: Commit) -> None:
        updates_df = aggregate_with_unique_cards(batch_df, commit, keys, measures)
        daily_aggregate.merge(
            updates_df,
            commit,
            finish=lambda df: model.predict(
                df.withColumn("is_weekend", weekend_flag(DAY))
            ),
        )

    template_df = payments.groupBy(*keys).agg(
        *named(measures), F.lit(0.0).alias("predicted")
    )
    stream = daily_aggregate.start(payments, output, merge_batch, template_df)
    actual = F.zeroifnull(LOSS).cast("double").alias("actual")
    return RunningStream(
        stream.query,
        lambda: stream.read().select(*keys, "total_tx", actual, "predicted"),
    )
