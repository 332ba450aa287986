SELECT ticker, n_days, round(COLUMNS(* EXCLUDE (ticker, n_days)), 10) FROM {performance_metrics}
