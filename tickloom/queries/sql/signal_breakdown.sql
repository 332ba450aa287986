SELECT ticker, date, long_return AS return_20, short_return AS return_5,
       z_trend, z_reversion, z_sentiment, trend_part, reversion_part, sentiment_part
FROM {strategy_steps}
