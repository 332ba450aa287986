"""Strategy configuration shared by all stages."""

import json
import math
from dataclasses import asdict, dataclass, replace
from types import SimpleNamespace
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.errors import InvalidConfig
from tickloom.functions import market, signals, sizing
from tickloom.functions.calendar import REBALANCE_FREQUENCIES
from tickloom.functions.numeric import is_finite
from tickloom.schemas import SIGNALS, STRATEGY_CONFIG, SWEPT_PARAMETERS

# A standard deviation needs two values; a return needs one preceding row.
_MIN_LOOKBACKS = {
    **dict.fromkeys(["vol_lookback", "z_window", "sharpe_window"], 2),
    **dict.fromkeys(
        ["mom_lookback", "rev_lookback", "forward_horizon", "volume_lookback"], 1
    ),
}
_DIVISOR_FIELDS = ("initial_capital", "stress_volatility")
_GATE_FIELDS = {
    signals.RISK_ON: "risk_on_weights",
    signals.RISK_OFF: "risk_off_weights",
}


@dataclass(frozen=True)
class StrategyConfig:
    """A validated set of strategy parameters. Lookbacks count rows, not calendar days.

    Attributes:
        vol_lookback: number of daily returns in the rolling volatility window.
        mom_lookback: return lookback for the trend signal.
        rev_lookback: return lookback for the reversion signal.
        z_window: window size for each signal's rolling z-score.
        vol_regime_threshold: daily volatility above which a ticker is in ``risk_off``.
        max_position: maximum position size, as a fraction of capital.
        min_adv_dollars: minimum average daily dollar volume required to hold a position.
        vol_target: annualised volatility target to which positions are scaled down.
        base_cost_bps: commission, in basis points of traded notional.
        slip_bps: baseline slippage, in basis points of traded notional.
        rebalance_freq: rebalance schedule, such as ``W-FRI``.
        initial_capital: starting cash for each account.
        max_turnover: maximum weight change per rebalance.
        risk_on_weights: trend, reversion and sentiment weights in the low-volatility regime.
        risk_off_weights: trend, reversion and sentiment weights in the high-volatility regime.
        signal_limit: clipping bound, in standard deviations, for each signal and the combined alpha.
        stress_slip_bps: maximum additional slippage due to volatility, in basis points.
        stress_volatility: daily volatility at which the full ``stress_slip_bps`` applies.
        forward_horizon: horizon of the forward return label, in rows.
        volume_lookback: window size for average daily volume.
        sharpe_window: window size for the tear sheet's rolling Sharpe ratio.
    """

    vol_lookback: int = 21
    mom_lookback: int = 20
    rev_lookback: int = 5
    z_window: int = 60
    vol_regime_threshold: float = 0.02
    max_position: float = 1.0
    min_adv_dollars: float = 5_000_000.0
    vol_target: float = 0.10
    base_cost_bps: float = 10.0
    slip_bps: float = 5.0
    rebalance_freq: str = "W-FRI"
    initial_capital: float = 100_000.0
    max_turnover: float = 0.25
    risk_on_weights: tuple[float, ...] = signals.DEFAULT_REGIME_WEIGHTS[signals.RISK_ON]
    risk_off_weights: tuple[float, ...] = signals.DEFAULT_REGIME_WEIGHTS[
        signals.RISK_OFF
    ]
    signal_limit: float = signals.SIGNAL_LIMIT
    stress_slip_bps: float = sizing.STRESS_SLIPPAGE_BPS
    stress_volatility: float = sizing.STRESS_VOLATILITY
    forward_horizon: int = market.FORWARD_HORIZON
    volume_lookback: int = market.VOLUME_LOOKBACK
    sharpe_window: int = 63

    def __post_init__(self) -> None:
        params = asdict(self)
        errors = []
        if params.pop("rebalance_freq") not in REBALANCE_FREQUENCIES:
            errors.append(f"unknown rebalance_freq {self.rebalance_freq!r}")
        for name in _GATE_FIELDS.values():
            weights = tuple(map(float, params.pop(name)))
            object.__setattr__(self, name, weights)
            if len(weights) != len(SIGNALS) or not all(map(math.isfinite, weights)):
                errors.append(
                    f"{name} must be {len(SIGNALS)} finite numbers, not {weights}"
                )
        for name, value in params.items():
            minimum = _MIN_LOOKBACKS.get(name, 0)
            if not math.isfinite(value) or value < minimum:
                errors.append(
                    f"{name} must be a finite number of at least {minimum}, not {value}"
                )
            if value == 0 and name in _DIVISOR_FIELDS:
                errors.append(f"{name} must not be 0")
        if errors:
            raise InvalidConfig("; ".join(errors))

    @property
    def bars_per_decision(self) -> int:
        """The number of trailing bars needed to compute a ticker's latest signal and target."""
        signal_rows = max(self.mom_lookback, self.rev_lookback) + self.z_window
        return 1 + max(signal_rows, self.vol_lookback, self.volume_lookback)

    def with_gate(self, overrides: signals.RegimeWeights) -> Self:
        """Return a copy with new signal weights for the regimes in ``overrides``."""
        return replace(
            self,
            **{_GATE_FIELDS[regime]: weights for regime, weights in overrides.items()},
        )

    def as_struct(self) -> Column:
        """Return the parameters as a constant struct column."""
        return F.from_json(F.lit(json.dumps(asdict(self))), STRATEGY_CONFIG)

    def varying(self, *names: str) -> SimpleNamespace:
        """Return the parameters with the named ones replaced by column references."""
        return SimpleNamespace(**asdict(self) | {name: F.col(name) for name in names})


DEFAULTS = StrategyConfig()

Settings = StrategyConfig | SimpleNamespace
"""A constant configuration, or a per-row one built by ``StrategyConfig.varying``."""


def get_regime_weights(config: Settings) -> signals.RegimeWeights:
    """Return the three signal weights for each regime."""
    return {regime: getattr(config, name) for regime, name in _GATE_FIELDS.items()}


def config_validation_error() -> Column:
    """Return the first validation error for a row of swept parameters, or null if it is valid."""
    frequency = F.col("rebalance_freq")
    frequency_error = F.format_string("unknown rebalance_freq '%s'", frequency)
    errors = [
        F.when(frequency.isin(*REBALANCE_FREQUENCIES), None).otherwise(frequency_error)
    ]
    for name in SWEPT_PARAMETERS.names:
        if name != "rebalance_freq":
            value = F.col(name).cast("double")
            minimum = _MIN_LOOKBACKS.get(name, 0)
            in_range = value > minimum if name in _DIVISOR_FIELDS else value >= minimum
            error_message = F.format_string(f"{name} cannot be %s", value)
            errors.append(
                F.when(is_finite(value) & in_range, None).otherwise(error_message)
            )
    return F.coalesce(*errors)
