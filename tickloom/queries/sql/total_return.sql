SELECT ticker, total_return FROM {performance_metrics}
