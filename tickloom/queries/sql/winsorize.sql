SELECT ticker, date, z_sentiment, alpha_sentiment FROM {strategy_steps}
