SELECT ticker, total_cost FROM {performance_metrics}
