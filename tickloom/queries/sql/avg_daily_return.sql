SELECT ticker, avg_daily_return FROM {performance_metrics}
