"""Daily aggregations of labelled payments, by feature group and as one combined table.

Raw payments are never joined to a dimension here. They are first aggregated to one row per category and date, or
per merchant and date, and risk ranks, size classes and watchlists are applied to those rows. Each category or
merchant therefore contributes one row per date, regardless of its payment count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagcast.columns import (
    AMOUNT,
    CARD,
    DAY,
    EXTRACT,
    LOSS,
    MCC,
    MERCHANT,
    TARGET_DAY,
    TIME,
)
from lagcast.config import MERCHANT_DAY_CATEGORIES, FeatureSettings
from lagcast.functions.calendar import calendar_features, utc_date, weekend_flag
from lagcast.functions.labels import risk_weighted_amount
from lagcast.functions.names import pair_key, split_key
from lagcast.functions.numeric import amount_where, money_sum, named, rounded_ratio
from lagcast.operators.history import arrival_offset, history_from_arrivals
from lagcast.operators.joins import assemble_features, null_safe_join, union_by_name
from lagcast.operators.merchants import (
    profile_merchant_days,
    size_flags,
    compute_size_ranks,
)
from lagcast.operators.payments import cancellations, decline_flags, watchlist_flags
from lagcast.operators.risk import RANK, build_risk_dimension_from_totals
from lagcast.session import (
    GROUPED_ROWS_PER_TASK,
    run_concurrently,
    grouping_tasks,
    materialize,
)

TURNOVER = "total_operation_amount"
WEIGHTED_TURNOVER = "penalized_total_operation_amount"
PAIRS = "unique_merchant_card_pairs"

# Ratio name -> (numerator column, denominator column).
RATIOS = {
    "avg_unique_card_amount": (TURNOVER, "unique_cards"),
    "amount_transaction_ratio": (TURNOVER, "total_tx"),
    "avg_transaction_per_merchant": ("total_tx", "unique_merchants"),
    "avg_rejected_tx_merchant": ("total_rejected", "unique_merchants"),
    "rejected_accepted_ratio": ("total_rejected", "total_accepted"),
    "remote_ratio": ("remote_tx", "total_tx"),
}
RISK_RATIOS = {
    "avg_pen_amount_per_card": (WEIGHTED_TURNOVER, "unique_cards"),
    "avg_pen_amount_norm": (WEIGHTED_TURNOVER, TURNOVER),
    "high_risk_tx_ratio": ("high_risk_tx", "total_tx"),
}

# A sketch of 2 ** 13 hashes is exact up to that many distinct values and has a 1.1% standard error above that.
SKETCH_LOG_SIZE = 13

# Skew threshold: if a pair key prefix has more payments than this on one date, its keys are spread over all tasks.
CROWDED_STEM_ROWS = GROUPED_ROWS_PER_TASK // 10
# Hot prefixes are detected from a 1-in-N sample of pairs. Sampling only affects partitioning; counts stay exact.
PAIRS_PER_PROBE = 100


def volume_measures() -> dict[str, Column]:
    """Return aggregations for payment counts, turnover and loss. All are additive across groups."""
    return {
        "total_tx": F.count("*"),
        "total_accepted": F.sum("transaction_accepted"),
        "total_rejected": F.sum("transaction_rejected"),
        "remote_tx": F.sum("is_remote"),
        TURNOVER: money_sum(AMOUNT),
        LOSS: money_sum(LOSS),
    }


def distinct_keys() -> dict[str, Column]:
    """Return the key expression for each distinct count. Nulls are not counted, but a pair key is never null."""
    return {
        "unique_cards": F.col(CARD),
        "unique_merchants": F.col(MERCHANT),
        "mcc_distinct_counts": F.col(MCC),
        PAIRS: pair_key(CARD, MERCHANT),
    }


def distinct_measures(*names: str) -> dict[str, Column]:
    """Return exact distinct count aggregations for the named measures."""
    keys = distinct_keys()
    return {name: F.count_distinct(keys[name]) for name in names}


def estimated_distinct_measures(*names: str) -> dict[str, Column]:
    """Return approximate distinct count aggregations for the named measures. Only sketches are shuffled.

    A theta sketch keeps the smallest hashes, so its estimate depends only on the set of values, not on their
    order or duplicates. Values are hashed first because the sketch would skip empty strings.
    """
    keys = distinct_keys()
    hashes = {
        name: F.when(keys[name].isNotNull(), F.xxhash64(keys[name])) for name in names
    }
    return {
        name: F.theta_sketch_estimate(F.theta_sketch_agg(value, SKETCH_LOG_SIZE))
        for name, value in hashes.items()
    }


def ratio_measures(ratios: dict[str, tuple[str, str]]) -> dict[str, Column]:
    """Return ratios of daily measures, rounded to four decimal places."""
    return {
        name: rounded_ratio(F.col(numerator), F.col(denominator))
        for name, (numerator, denominator) in ratios.items()
    }


def decline_measures(settings: FeatureSettings) -> dict[str, Column]:
    """Return aggregations counting declines by reason, over rows with a response code and ``total_tx``."""
    return {
        name: F.sum(is_declined * F.col("total_tx"))
        for name, is_declined in decline_flags(settings).items()
    }


def risk_aggregations() -> dict[str, Column]:
    """Return aggregations for risk-weighted turnover and high-risk payment count, over :func:`join_category_risk`."""
    return {
        WEIGHTED_TURNOVER: money_sum(
            risk_weighted_amount(F.col(TURNOVER), F.col(RANK))
        ),
        "high_risk_tx": _count_payments_where(F.col("is_high_risk") == 1),
    }


def segment_aggregations() -> dict[str, Column]:
    """Return aggregations for activity at small, big and new merchants, over :func:`aggregate_segment_volume`."""
    is_new = F.col("is_new_merchant") == 1
    return {
        "small_merchant_amount": _sum_turnover_where(F.col("small_merchant") == 1),
        "big_merchant_amount": _sum_turnover_where(F.col("big_merchant") == 1),
        "new_merchant_tx": _count_payments_where(is_new),
        "new_merchant_amount": _sum_turnover_where(is_new),
    }


def category_watchlist_aggregations(settings: FeatureSettings) -> dict[str, Column]:
    """Return payment count and turnover aggregations for watchlist categories, over the volume by category."""
    category = F.col(MCC)
    return {
        **{
            f"mcc_{code}_count": _count_payments_where(category == code)
            for code in settings.counted_categories
        },
        **{
            f"mcc_{code}_amount": _sum_turnover_where(category == code)
            for code in settings.summed_categories
        },
    }


def merchant_watchlist_aggregations(settings: FeatureSettings) -> dict[str, Column]:
    """Return a turnover aggregation for each merchant watchlist entry.

    Apply these to the output of :func:`aggregate_watchlist_volume` or :func:`aggregate_segment_volume`.
    """
    return {
        f"{entry.watch}_amount": _sum_turnover_where(F.col(f"at_{entry.watch}"))
        for entry in settings.name_watches
    }


def cancellation_count_expr(
    events: Column, total_tx: Column, per: str = "transaction"
) -> Column:
    """Return a day's cancellation count, counted once (zero if none) or once per payment (null if none)."""
    return F.zeroifnull(events) if per == "day" else F.nullifzero(events) * total_tx


def volume(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`volume_measures` by date and any additional ``by`` columns."""
    return payments.groupBy(*by, DAY).agg(*named(volume_measures()))


def aggregate_by_day(rows: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Aggregate the given measures by date."""
    return rows.groupBy(DAY).agg(*named(measures))


def count_distinct_by_day(payments: DataFrame, *names: str) -> DataFrame:
    """Compute the named exact distinct counts per date. Rows are shuffled by date and value, so no date is a hot key.

    Most values rarely repeat within a date, so they are deduplicated only after the shuffle, in tasks of bounded size.
    Categories have low cardinality, so they are deduplicated before it, in a separate pass. If cards and pairs are
    also requested, that pass detects cards with too many pairs for one task, and all other cards are shuffled only
    as part of their pair keys.
    """
    keys = distinct_keys()
    num_partitions = grouping_tasks(payments)
    categories = payments
    distinct_dfs = []
    if {"mcc_distinct_counts", "unique_cards", PAIRS} <= set(names):
        categories, hot_prefixes = _find_categories_and_hot_prefixes(
            payments, keys[PAIRS]
        )
        distinct_dfs.append(
            _get_distinct_cards_and_pairs(
                payments,
                keys["unique_cards"],
                keys[PAIRS],
                hot_prefixes,
                num_partitions,
            )
        )
    if "mcc_distinct_counts" in names:
        distinct_dfs.append(
            categories.select(
                DAY, keys["mcc_distinct_counts"].alias("mcc_distinct_counts")
            ).distinct()
        )
    if remaining_keys := {
        name: keys[name]
        for name in names
        if not any(name in df.columns for df in distinct_dfs)
    }:
        distinct_dfs.append(
            _get_distinct_values(payments, remaining_keys, num_partitions)
        )
    return aggregate_by_day(
        union_by_name(*distinct_dfs), {name: F.count(name) for name in names}
    )


def join_category_risk(category_days: DataFrame, risk: DataFrame) -> DataFrame:
    """Join the rank and high-risk flag of each non-null category in ``risk`` to the volume by category and date."""
    # A plain join would push a null filter into one of the two uses of the rates, and so compute them twice.
    risk_columns = {
        name: F.when(F.col(MCC).isNotNull(), F.col(name))
        for name in (RANK, "is_high_risk")
    }
    return null_safe_join(category_days, risk.select(MCC, *named(risk_columns)), [MCC])


def aggregate_watchlist_volume(
    payments: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Aggregate volume by date and by the watchlist entries that the merchant name matches."""
    watchlist_columns = _watchlist_columns(settings)
    return volume(payments.withColumns(watchlist_columns), list(watchlist_columns))


def aggregate_segment_volume(
    payments: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Aggregate payment count, turnover and non-null ``merchants`` by date and merchant segment.

    Segments are defined by merchant size, the new-merchant flag and watchlist matches. Payments are scanned once.
    Every merchant is new on exactly one date, so the materialized totals also contain the histogram of merchant
    sizes used to derive the size classes.
    """
    is_named = F.col(MERCHANT).isNotNull().alias("is_named")
    segment_keys = [
        "tx_count",
        "is_new_merchant",
        is_named,
        *named(_watchlist_columns(settings)),
    ]
    aggregations = {
        "rows": F.count("*"),
        "total_tx": F.sum("total_tx"),
        TURNOVER: F.sum(TURNOVER),
    }
    segment_totals = materialize(
        profile_merchant_days(volume(payments, [MERCHANT]))
        .groupBy(DAY, *segment_keys)
        .agg(*named(aggregations))
    )
    ranked = segment_totals.join(
        F.broadcast(
            compute_size_ranks(
                segment_totals.filter("is_new_merchant = 1"), weight="rows"
            )
        ),
        "tx_count",
    )
    is_small = F.when(
        F.col("is_named"), F.col("size_rank") <= settings.small_merchant_cutoff
    )
    return ranked.withColumns(
        {
            "merchants": amount_where(F.col("is_named"), F.col("rows")),
            **size_flags(is_small),
        }
    )


def count_declines_by_day(payments: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Count payments and declines by reason per date. Codes are parsed once per date, not once per payment."""
    volume_by_code = volume(payments, ["authorisation_response_cde"])
    return aggregate_by_day(
        volume_by_code, {"total_tx": F.sum("total_tx"), **decline_measures(settings)}
    )


def count_events_by_day(events: DataFrame, day: str) -> DataFrame:
    """Count ``events`` and distinct ``cards`` for each UTC date with events. ``day`` names the date column."""
    return events.groupBy(utc_date(TIME).alias(day)).agg(
        F.count("*").alias("events"), F.count_distinct(CARD).alias("cards")
    )


def aggregate_core_measures(
    payments: DataFrame, key: str, extra: dict[str, Column] | None = None
) -> DataFrame:
    """Aggregate volume, distinct cards and merchants, and ``extra`` by ``key`` and date, and add a weekend flag."""
    measures = {
        **volume_measures(),
        **distinct_measures("unique_cards", "unique_merchants"),
        **(extra or {}),
    }
    return (
        payments.groupBy(key, DAY)
        .agg(*named(measures))
        .withColumn("is_weekend", weekend_flag(DAY))
    )


def category_amount_aggregations() -> dict[str, Column]:
    """Return a turnover aggregation for each category used as a feature by the merchant-day model."""
    category, amount = F.col(MCC), F.col(AMOUNT)
    return {
        f"mcc_{code}_amount": money_sum(F.when(category == code, amount))
        for code in MERCHANT_DAY_CATEGORIES
    }


def build_merchant_daily_features(payments: DataFrame) -> DataFrame:
    """Compute the features and loss for each merchant and date.

    Most groups have few payments, so raw rows are shuffled once instead of shuffling wider partial aggregates twice.
    """
    has_merchant = F.max(F.col(MERCHANT).isNotNull().cast("long"))
    repartitioned = payments.repartition(grouping_tasks(payments), MERCHANT, DAY)
    return aggregate_core_measures(
        repartitioned,
        MERCHANT,
        {"unique_merchants": has_merchant, **category_amount_aggregations()},
    )


def build_daily_features(
    payments: DataFrame,
    card_status: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    with_history: bool = False,
) -> DataFrame:
    """Build one row per date with payments, containing the weekend flag and all daily measures. Nulls are preserved.

    Three passes over the payments run concurrently (by category, merchant and card), each producing one row per
    date. Category risk is learned from the training extract only. The default settings produce 46 measures.
    ``with_history`` appends the known rolling statistics and lags without an additional pass.
    """

    def build_category_features() -> list[DataFrame]:
        category_totals = materialize(
            _aggregate_by_category(payments, settings, with_history)
        )
        steps = [
            lambda: materialize(_build_category_measures(category_totals, settings))
        ]
        if with_history:
            steps.append(
                lambda: materialize(_build_history_measures(category_totals, settings))
            )
        return run_concurrently(payments.sparkSession, *steps)

    def build_merchant_features() -> DataFrame:
        segments = aggregate_segment_volume(payments, settings)
        measures = {
            "unique_merchants": F.sum("merchants"),
            **segment_aggregations(),
            **merchant_watchlist_aggregations(settings),
        }
        return materialize(aggregate_by_day(segments, measures))

    def build_card_features() -> DataFrame:
        events = count_events_by_day(cancellations(card_status, settings), DAY).select(
            DAY, "events"
        )
        return materialize(
            assemble_features(
                count_distinct_by_day(payments, "unique_cards", PAIRS), events, on=DAY
            )
        )

    (categories, *history), merchants, cards = run_concurrently(
        payments.sparkSession,
        build_category_features,
        build_merchant_features,
        build_card_features,
    )
    decline_columns = [name for name, _ in settings.decline_codes]
    derived_columns = {
        **calendar_features(DAY),
        **ratio_measures(RATIOS | RISK_RATIOS),
        **{
            name: F.col("total_tx")
            for name in decline_columns
            if settings.count_declines == "rows"
        },
        "total_cancellations": cancellation_count_expr(
            F.col("events"), F.col("total_tx"), settings.cancellations_per
        ),
    }
    features = assemble_features(
        categories, merchants, cards, *history, on=DAY
    ).withColumns(derived_columns)
    ordered_columns = _column_order(
        decline_columns,
        list(category_watchlist_aggregations(settings)),
        list(merchant_watchlist_aggregations(settings)),
    )
    return features.select(
        *ordered_columns,
        *(name for df in history for name in df.columns if name != DAY),
    )


def _get_distinct_values(
    payments: DataFrame, keys: dict[str, Column], tasks: int
) -> DataFrame:
    """Return one row per date and distinct value of each key, with the value in the column named after that key."""
    values = payments.select(
        DAY, F.posexplode(F.array(*keys.values())).alias("measure", "value")
    )
    columns = {
        name: F.when(F.col("measure") == index, F.col("value"))
        for index, name in enumerate(keys)
    }
    return (
        values.repartition(tasks, *values.columns)
        .distinct()
        .select(DAY, *named(columns))
    )


def _find_categories_and_hot_prefixes(
    payments: DataFrame, pair: Column
) -> tuple[DataFrame, DataFrame]:
    """Return each date's categories (with some duplicates) and the hashes of hot (date, prefix) keys, in one pass."""
    prefix, _ = split_key(pair)
    sampled_hash = F.when(
        F.xxhash64(CARD, MERCHANT) % PAIRS_PER_PROBE == 0, F.xxhash64(DAY, prefix)
    )
    group_counts = materialize(
        payments.groupBy(DAY, MCC, sampled_hash.alias("probed")).count()
    )
    prefix_counts = (
        group_counts.dropna(subset="probed")
        .groupBy("probed")
        .agg((F.sum("count") * PAIRS_PER_PROBE).alias("rows"))
    )
    return group_counts.select(DAY, MCC), prefix_counts.filter(
        F.col("rows") > CROWDED_STEM_ROWS
    ).select("probed").toDF("crowded")


def _get_distinct_cards_and_pairs(
    payments: DataFrame, card: Column, pair: Column, hot_prefixes: DataFrame, tasks: int
) -> DataFrame:
    """Return distinct cards and pair keys like :func:`_get_distinct_values`, shuffling about one row per payment.

    Pair keys are partitioned by prefix (``stem``), the text before the last underscore, so pairs that produce the
    same key always share a partition. The prefix is nearly always the card, which is then derived from it. Any other
    card is shuffled as an extra row, as a prefix with a null suffix (``ending``). To avoid skew, keys matching
    ``hot_prefixes`` are not split: each full key acts as its own prefix.
    """
    prefix, suffix = split_key(F.col("pair"))
    unsplit_columns = {"stem": F.col("pair"), "ending": F.lit("")}
    is_hot = F.col("crowded").isNotNull()
    null_suffix = F.lit(None).cast("string").alias("ending")
    prefix_is_card = F.col("holds_card")
    pairs = (
        payments.select(DAY, card.alias("card"), pair.alias("pair"))
        .withColumns({"stem": prefix, "ending": suffix})
        .join(
            F.broadcast(hot_prefixes),
            F.xxhash64(DAY, "stem") == F.col("crowded"),
            "left",
        )
        .withColumns(
            {
                name: F.when(is_hot, value).otherwise(F.col(name))
                for name, value in unsplit_columns.items()
            }
        )
        .withColumn("holds_card", F.col("stem").eqNullSafe(F.col("card")))
    )
    card_only_row = F.struct(
        F.when(~prefix_is_card, F.col("card")).alias("stem"),
        null_suffix,
        prefix_is_card,
    )
    shuffle_input = pairs.select(
        DAY,
        F.inline(F.array(F.struct("stem", "ending", prefix_is_card), card_only_row)),
    )
    suffixes = F.when(prefix_is_card, F.array("ending", null_suffix)).otherwise(
        F.array("ending")
    )
    deduplicated = (
        shuffle_input.filter(F.col("stem").isNotNull())
        .repartition(tasks, DAY, "stem")
        .select(DAY, "stem", F.explode(suffixes).alias("ending"))
        .distinct()
    )
    columns = {
        "unique_cards": F.when(F.col("ending").isNull(), F.col("stem")),
        PAIRS: F.concat("stem", "ending"),
    }
    return deduplicated.select(DAY, *named(columns))


def _aggregate_by_category(
    payments: DataFrame, settings: FeatureSettings, with_history: bool
) -> DataFrame:
    """Aggregate volume and ``fraud_tx`` by extract, category, date and any grouping keys needed downstream."""
    group_keys = [EXTRACT, MCC, DAY]
    if with_history:
        group_keys.append(
            arrival_offset(max([*settings.rolling_windows, *settings.lags, 1]))
        )
    if settings.count_declines == "matches":
        group_keys.append("authorisation_response_cde")
    return payments.groupBy(group_keys).agg(
        *named({**volume_measures(), "fraud_tx": F.count_if("is_fraud")})
    )


def _build_category_measures(
    category_totals: DataFrame, settings: FeatureSettings
) -> DataFrame:
    volume_aggs = {name: F.sum(name) for name in volume_measures()}
    decline_aggs = (
        decline_measures(settings) if settings.count_declines == "matches" else {}
    )
    risk = build_risk_dimension_from_totals(
        category_totals.filter(F.col(EXTRACT) == "train"),
        MCC,
        settings.high_risk_quantile,
    )
    category_days = join_category_risk(
        category_totals.groupBy(MCC, DAY).agg(*named(volume_aggs | decline_aggs)), risk
    )
    measures = {
        **volume_aggs,
        "mcc_distinct_counts": F.count(MCC),
        **risk_aggregations(),
        **category_watchlist_aggregations(settings),
    }
    return aggregate_by_day(
        category_days, measures | {name: F.sum(name) for name in decline_aggs}
    )


def _build_history_measures(
    category_totals: DataFrame, settings: FeatureSettings
) -> DataFrame:
    arrivals = category_totals.groupBy(DAY, "first_offset").agg(
        F.sum("total_tx").alias("rows"), F.sum(LOSS).alias("total")
    )
    return history_from_arrivals(
        arrivals, settings.rolling_windows, settings.lags
    ).withColumnRenamed(TARGET_DAY, DAY)


def _column_order(
    decline_columns: list[str], category_columns: list[str], names: list[str]
) -> list[str]:
    """Return the daily table's fixed column order, which consumers that read by position rely on."""
    return [
        DAY,
        "is_weekend",
        "small_merchant_amount",
        "big_merchant_amount",
        WEIGHTED_TURNOVER,
        "avg_pen_amount_per_card",
        "avg_pen_amount_norm",
        "total_cancellations",
        "total_tx",
        "remote_tx",
        "unique_cards",
        "unique_merchants",
        "mcc_distinct_counts",
        "avg_unique_card_amount",
        "total_rejected",
        "total_accepted",
        "avg_rejected_tx_merchant",
        LOSS,
        TURNOVER,
        "month_sin",
        "month_cos",
        "day_of_month_cos",
        "day_of_month_sin",
        *decline_columns,
        PAIRS,
        "new_merchant_tx",
        "new_merchant_amount",
        "amount_transaction_ratio",
        "avg_transaction_per_merchant",
        "rejected_accepted_ratio",
        "remote_ratio",
        "high_risk_tx_ratio",
        *names[:1],
        *category_columns,
        *names[1:],
    ]


def _watchlist_columns(settings: FeatureSettings) -> dict[str, Column]:
    return {
        f"at_{name}": is_match for name, is_match in watchlist_flags(settings).items()
    }


def _count_payments_where(condition: Column) -> Column:
    return F.sum(amount_where(condition, F.col("total_tx")))


def _sum_turnover_where(condition: Column) -> Column:
    return money_sum(amount_where(condition, F.col(TURNOVER)))
