"""Tests for stock split detection and the split-adjusted panel."""

import pytest

from tests.rows import table, collect_sorted_tuples, values, weekdays
from tickloom import cli, schemas
from tickloom.operators.adjustment import with_split_ratio
from tickloom.sources import workspace as datasets

DAYS = weekdays(4)


def bars(spark, histories: dict[str, list[tuple[float, float]]]):
    rows = [
        (ticker, day, *[close] * 4, volume)
        for ticker, history in histories.items()
        for day, (close, volume) in zip(DAYS, history)
    ]
    return table(spark, schemas.BARS, rows)


def test_detects_split_from_large_price_jump_with_opposite_volume_change(spark):
    ratios = {(0.3, 11): 2, (0.216, 11): 3, (5.4, 9): 0.1}
    ratios |= dict.fromkeys([(0.301, 11), (0.1, 10), (0.1, 9)], 1)
    histories = {str(i): [(0.54, 10), next_bar] for i, next_bar in enumerate(ratios)}
    result_df = with_split_ratio(bars(spark, histories))
    assert values(result_df, "split_ratio", "date", "ticker") == [1] * 6 + list(
        ratios.values()
    )


def test_adjusted_panel_removes_split_jumps_and_preserves_dollar_volume(workspace):
    history = [(100, 10), (25.5, 40), (26, 50), (51, 20)]
    workspace.write(datasets.CLEAN_BARS, bars(workspace.spark, {"T": history}))
    for job in (["adjust-splits"], ["panel", "--adjusted"]):
        assert cli.main([*job, "--output", workspace.root]) == 0
    assert collect_sorted_tuples(workspace.read(datasets.STOCK_SPLITS)) == [
        ("T", DAYS[1], 4),
        ("T", DAYS[3], 0.5),
    ]
    panel = workspace.read(datasets.PANEL)
    assert panel.columns == schemas.PANEL.names
    assert values(panel, "ret_1d", "date") == pytest.approx(
        [0.02, 26 / 25.5 - 1, 51 / 52 - 1]
    )
    assert values(panel, "dollar_volume", "date") == [
        close * volume for close, volume in history[1:]
    ]
    assert values(workspace.read(datasets.CLEAN_BARS), "close", "date")[0] == 100
