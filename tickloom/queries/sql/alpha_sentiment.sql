SELECT ticker, date, alpha_sentiment FROM {strategy_steps}
