SELECT ticker, date, z_trend, z_reversion, z_sentiment FROM {strategy_steps}
