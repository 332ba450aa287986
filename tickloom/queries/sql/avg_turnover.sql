SELECT ticker, avg_turnover FROM {performance_metrics}
