"""Price and news signals, position sizing and backtests for many tickers, on Apache Spark."""

import sys

from pyspark import cloudpickle

from tickloom.config import StrategyConfig
from tickloom.runtime import build_session

__all__ = ["StrategyConfig", "build_session"]

# Pickle by value so the few Python helpers that run on executors are serialized with each task
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
