SELECT ticker, date, alpha_combined FROM {strategy_steps}
