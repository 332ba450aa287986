SELECT ticker, win_rate FROM {performance_metrics}
