SELECT ticker, final_nav FROM {performance_metrics}
