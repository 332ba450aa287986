SELECT ticker, sharpe FROM {performance_metrics}
