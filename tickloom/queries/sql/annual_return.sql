SELECT ticker, annual_return FROM {performance_metrics}
