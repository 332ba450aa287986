SELECT ticker, date, alpha_reversion FROM {strategy_steps}
