SELECT ticker, annual_vol FROM {performance_metrics}
