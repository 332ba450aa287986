SELECT ticker, date, alpha_trend, alpha_reversion, alpha_sentiment, regime, alpha_combined
FROM {strategy_steps}
