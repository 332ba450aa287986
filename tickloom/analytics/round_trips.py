"""First-in, first-out (FIFO) lot matching of sells to buys.

Each trade covers an interval of its ticker's cumulative bought or sold weight. Under FIFO, a sell
closes the buys whose intervals overlap its own. Both running totals are sorted together, and each
interval between consecutive totals is one lot segment. This needs no queue or join, only window
functions partitioned by ticker.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.trading import WEIGHT_NOISE
from tickloom.functions.windows import ticker_window, expanding_window


def round_trip_trades(ledger: DataFrame) -> DataFrame:
    """Return one row per lot segment closed by a sell, and one per lot still open (``is_open``).

    Each row has its ``weight``, holding-period ``gross_pnl`` and pro rata entry and exit ``cost``.
    The ledger must have one row per ticker and date and include ``ret_1d``.
    """
    event = F.col("event")
    is_buy = F.col("event.kind") == "buy"
    desc_window = Window.partitionBy("ticker").orderBy(
        F.desc("event.mark"), F.desc("event.date")
    )
    lot_segments = _trade_events(ledger).select(
        "ticker",
        (event["mark"] - F.lead(event["mark"], 1, 0.0).over(desc_window)).alias(
            "weight"
        ),
        F.last(F.when(is_buy, event), ignorenulls=True)
        .over(expanding_window(desc_window))
        .alias("bought"),
        F.last(F.when(~is_buy, event), ignorenulls=True)
        .over(expanding_window(desc_window))
        .alias("sold"),
    )
    weight = F.col("weight")
    entry_event = F.col("bought")
    exit_event = F.col("sold")
    return lot_segments.filter(
        entry_event.isNotNull() & (weight > WEIGHT_NOISE)
    ).select(
        "ticker",
        entry_event["date"].alias("entry_date"),
        exit_event["date"].alias("exit_date"),
        (exit_event["kind"] == "end").alias("is_open"),
        weight,
        F.datediff(exit_event["date"], entry_event["date"]).alias("holding_days"),
        (weight * (exit_event["gained"] - entry_event["gained"])).alias("gross_pnl"),
        (weight * (entry_event["unit_cost"] + exit_event["unit_cost"])).alias("cost"),
    )


def _trade_events(ledger: DataFrame) -> DataFrame:
    """Return trades with running totals of weight per side (``mark``) and unit P&L (``gained``)."""
    daily_cols = {
        "change": F.col("position_weight")
        - F.lag("position_weight", 1, 0.0).over(ticker_window()),
        "unit_gain": F.zeroifnull(F.col("ret_1d") * F.lag("nav").over(ticker_window())),
        "is_last": F.lead("date").over(ticker_window()).isNull(),
    }
    weight_change, zero = F.col("change"), F.lit(0.0)
    increments = {
        "bought": F.greatest(weight_change, zero),
        "sold": F.greatest(-weight_change, zero),
        "gained": F.col("unit_gain"),
    }
    running_totals = {
        name: F.sum(value).over(expanding_window(ticker_window()))
        for name, value in increments.items()
    }

    def build_event(
        condition: Column, kind: str, cumulative_weight: Column, unit_cost: Column
    ) -> Column:
        fields = (
            F.lit(kind).alias("kind"),
            cumulative_weight.alias("mark"),
            unit_cost.alias("unit_cost"),
        )
        return F.when(condition, F.struct(*fields, "date", "gained"))

    unit_trade_cost = F.try_divide("trade_cost", "turnover")
    events = F.array(
        build_event(weight_change > 0, "buy", F.col("bought"), unit_trade_cost),
        build_event(weight_change < 0, "sell", F.col("sold"), unit_trade_cost),
        # A zero-cost sentinel event on the last date matches any lots that are still open.
        build_event(F.col("is_last"), "end", F.lit(math.inf), zero),
    )
    with_totals = ledger.withColumns(daily_cols).withColumns(running_totals)
    return with_totals.select("ticker", F.explode(events).alias("event")).dropna(
        subset="event"
    )
