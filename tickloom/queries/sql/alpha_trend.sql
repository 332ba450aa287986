SELECT ticker, date, alpha_trend FROM {strategy_steps}
