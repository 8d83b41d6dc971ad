"""Tests that config validation rejects values that would silently produce wrong results."""

from datetime import date, timedelta

import pytest

from lagcast import config
from lagcast.streaming.collector import FrameCollector


@pytest.mark.parametrize(
    "build",
    [
        lambda: config.Period(date(2024, 2, 1), date(2024, 1, 1)),
        lambda: config.Periods(
            test=config.Period(date(2024, 12, 31), date(2025, 1, 31))
        ),
        lambda: config.FeatureSettings(fill="forward"),
        lambda: config.FeatureSettings(count_declines="all"),
        lambda: config.Oversampling(copies=0),
        lambda: config.ForestSettings(tree_count=0),
        lambda: config.ForestSettings(max_features="half"),
        lambda: config.ForecastSettings(grid=()),
        lambda: config.CropFractions(left=0.9, right=0.1),
        lambda: config.CropFractions(bottom=1.5),
        lambda: FrameCollector(gap=timedelta(0)),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()


def test_default_grid_and_features():
    settings = config.ForecastSettings()
    assert len(set(settings.grid)) == 32
    assert len(set(settings.model_features)) == 48
    assert {
        forest_settings.features_per_split(48) for forest_settings in settings.grid
    } == {6, 5}
