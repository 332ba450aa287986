SELECT ticker, max_drawdown FROM {performance_metrics}
