"""Job configuration: date ranges, codes, watchlists, model hyperparameters and camera geometry."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import product
from typing import Literal


def _check_choice(setting: str, value: object, *choices: str) -> None:
    if value not in choices:
        raise ValueError(
            f"{setting} must be one of {', '.join(choices)}; got {value!r}"
        )


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"a period cannot start on {self.first} and end on {self.last}"
            )


@dataclass(frozen=True)
class Periods:
    """The training period, test period and label extraction date."""

    train: Period = Period(date(2023, 6, 1), date(2024, 12, 31))
    test: Period = Period(date(2025, 1, 1), date(2025, 4, 30))
    extracted_on: date = date(2025, 6, 6)

    def __post_init__(self) -> None:
        if self.train.last >= self.test.first:
            raise ValueError(
                "the test period must start after the training period ends"
            )


@dataclass(frozen=True)
class WatchlistEntry:
    """A watchlisted merchant, matched by case-insensitive substring or, if ``exact`` is set, by exact name."""

    watch: str
    pattern: str
    exact: bool = False


@dataclass(frozen=True)
class FeatureSettings:
    """Codes, watchlists and thresholds used to build the payment-level and daily features.

    Four defaults preserve the feature definitions that existing models were trained on:

    - ``count_declines="rows"`` sets each decline counter to the daily payment count; ``"matches"`` counts
      only the payments declined for that reason.
    - ``cancellations_per="transaction"`` counts a day's cancellations once per payment on that day;
      ``"day"`` counts them once.
    - ``fill="backfill"`` fills missing values from the next available day; ``"zero"`` avoids look-ahead.
    - ``curve_match="exact"`` leaves a day's target null if its age matches no observed label delay;
      ``"asof"`` falls back to the nearest shorter delay.
    """

    accepted_status: str = "ACCP"
    rejected_status: str = "RJCT"
    remote_prefix: str = "REMOTE"
    # Card status codes that indicate a cancellation.
    cancellation_statuses: tuple[str, ...] = ("06", "09")
    # Decline reasons and their authorisation response codes.
    decline_codes: tuple[tuple[str, int], ...] = (
        ("number_tx_exceeded", 65),
        ("cash_withdrawal_exceeded", 61),
        ("card_number_invalid", 14),
        ("invalid_pin", 55),
        ("invalid_cvv", 82),
    )
    # High-risk merchant category codes used for payment counts and amount totals, respectively.
    counted_categories: tuple[str, ...] = ("6051", "4829")
    summed_categories: tuple[str, ...] = (
        "6051",
        "4829",
        "7995",
        "5999",
        "4722",
        "5944",
    )
    name_watches: tuple[WatchlistEntry, ...] = (
        WatchlistEntry("resale", "trovesta"),
        WatchlistEntry("betting", "BETMORLA PT", exact=True),
        WatchlistEntry("exchange", "zendrovex.example"),
        WatchlistEntry("onramp", "faldramp"),
    )
    small_merchant_cutoff: float = 0.05
    high_risk_quantile: float = 0.95
    rolling_windows: tuple[int, ...] = (7, 14)
    lags: tuple[int, ...] = (1, 7, 14)
    count_declines: Literal["rows", "matches"] = "rows"
    cancellations_per: Literal["transaction", "day"] = "transaction"
    fill: Literal["backfill", "zero"] = "backfill"
    curve_match: Literal["exact", "asof"] = "exact"

    def __post_init__(self) -> None:
        _check_choice("count_declines", self.count_declines, "rows", "matches")
        _check_choice("cancellations_per", self.cancellations_per, "transaction", "day")
        _check_choice("fill", self.fill, "backfill", "zero")
        _check_choice("curve_match", self.curve_match, "exact", "asof")


@dataclass(frozen=True)
class Oversampling:
    """Oversampling settings: days with a target above ``threshold`` appear ``copies`` times in the training set."""

    threshold: float = 100000
    copies: int = 5

    def __post_init__(self) -> None:
        if self.copies < 1:
            raise ValueError("copies must be at least 1")


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    tree_count: int = 100
    max_depth: int = 10
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    max_features: Literal["sqrt", "log2", "onethird", "all"] = "sqrt"
    seed: int = 42

    def __post_init__(self) -> None:
        _check_choice(
            "max_features", self.max_features, "sqrt", "log2", "onethird", "all"
        )
        if (
            min(
                self.tree_count, self.max_depth, self.min_split_rows, self.min_leaf_rows
            )
            < 1
        ):
            raise ValueError("tree count, depth and row limits must be at least 1")

    def features_per_split(self, feature_count: int) -> int:
        """Return the number of features to consider at each split, out of ``feature_count``."""
        subset_sizes = {
            "sqrt": math.isqrt(feature_count),
            "log2": feature_count.bit_length() - 1,
            "onethird": feature_count // 3,
            "all": feature_count,
        }
        return max(1, subset_sizes[self.max_features])


def build_forest_grid(**choices: tuple) -> tuple[ForestSettings, ...]:
    """Build a hyperparameter grid from every combination of the given :class:`ForestSettings` field values."""
    return tuple(
        ForestSettings(**dict(zip(choices, values)))
        for values in product(*choices.values())
    )


# Hyperparameter search space for the daily forecast (32 combinations).
GRID_CHOICES = {
    "tree_count": (100, 300),
    "max_depth": (10, 20),
    "min_split_rows": (2, 5),
    "min_leaf_rows": (1, 2),
    "max_features": ("sqrt", "log2"),
}

# The 48 columns of the daily table used as features by the forecast model.
MODEL_FEATURES = (
    "unique_cards",
    "total_rejected",
    "total_accepted",
    "mcc_4829_count",
    "total_operation_amount",
    "total_tx",
    "remote_tx",
    "unique_merchant_card_pairs",
    "new_merchant_tx",
    "total_cancellations",
    "month_sin",
    "month_cos",
    "is_weekend",
    "number_tx_exceeded",
    "cash_withdrawal_exceeded",
    "card_number_invalid",
    "invalid_pin",
    "invalid_cvv",
    "rejected_accepted_ratio",
    "remote_ratio",
    "amount_transaction_ratio",
    "avg_transaction_per_merchant",
    "rolling_mean_7",
    "rolling_max_7",
    "rolling_min_7",
    "rolling_sum_7",
    "rolling_std_7",
    "rolling_mean_14",
    "rolling_max_14",
    "rolling_min_14",
    "rolling_sum_14",
    "rolling_std_14",
    "lag_1",
    "lag_7",
    "lag_14",
    "day_of_month_cos",
    "day_of_month_sin",
    "mcc_6051_amount",
    "mcc_4829_amount",
    "small_merchant_amount",
    "big_merchant_amount",
    "new_merchant_amount",
    "mcc_7995_amount",
    "mcc_5999_amount",
    "mcc_4722_amount",
    "penalized_total_operation_amount",
    "avg_pen_amount_per_card",
    "avg_pen_amount_norm",
)

# Daily features for the per-category and per-merchant models.
SERIES_FEATURES = (
    "is_weekend",
    "total_tx",
    "total_rejected",
    "remote_tx",
    "unique_cards",
    "total_operation_amount",
)

# The pooled merchant-day model also uses the total payment amount in each of these categories.
MERCHANT_DAY_CATEGORIES = ("6051", "4829")
MERCHANT_DAY_FEATURES = (
    *SERIES_FEATURES,
    *(f"mcc_{code}_amount" for code in MERCHANT_DAY_CATEGORIES),
)
MERCHANT_DAY_FOREST = ForestSettings(
    tree_count=100, max_depth=10, max_features="onethird"
)


@dataclass(frozen=True)
class ReportSettings:
    """Error report settings: horizons and the weights for under- and over-prediction."""

    horizons: tuple[int, ...] = (1, 7, 30)
    under_weight: float = 1.0
    over_weight: float = 1.0


@dataclass(frozen=True)
class ForecastSettings:
    """Configuration for the daily forecast.

    By default, peak days are oversampled before the cross-validation split, so the same day can appear in both
    the training and validation folds. ``leak_free_folds`` splits first to avoid this leakage.
    """

    periods: Periods = Periods()
    features: FeatureSettings = FeatureSettings()
    model_features: tuple[str, ...] = MODEL_FEATURES
    oversampling: Oversampling = Oversampling()
    folds: int = 3
    leak_free_folds: bool = False
    grid: tuple[ForestSettings, ...] = build_forest_grid(**GRID_CHOICES)
    top_features: int = 15
    report: ReportSettings = ReportSettings()

    def __post_init__(self) -> None:
        if self.folds < 2 or not self.grid:
            raise ValueError("tuning needs at least two folds and one setting")


@dataclass(frozen=True)
class CropFractions:
    """The region of interest of a frame, as fractions of its height and width."""

    top: float = 0.0
    bottom: float = 1.0
    left: float = 0.17
    right: float = 0.83

    def __post_init__(self) -> None:
        if not (0 <= self.top < self.bottom <= 1 and 0 <= self.left < self.right <= 1):
            raise ValueError(
                "crop fractions need 0 <= top < bottom <= 1 and 0 <= left < right <= 1"
            )


# Camera defaults: the class to count, the confidence threshold (exclusive), the minimum interval between
# sampled frames, and the maximum arrival delay before a frame is considered late.
COUNTED_CLASS = "Surfer"
MIN_CONFIDENCE = 0.1
FRAME_GAP = timedelta(seconds=5)
MAX_FRAME_DELAY = timedelta(seconds=60)
