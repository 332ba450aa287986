SELECT * EXCLUDE (n_days) FROM {performance_metrics}
