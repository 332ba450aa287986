SELECT ticker, date, open, high, low, close, volume, ret_1d, logret_1d, fwd_ret_5d, dollar_volume,
       adv_shares_20d, adv_dollars_20d, vol_21d, hl_range, sent_mean, sent_sum, sent_count,
       alpha_trend, alpha_reversion, alpha_sentiment, regime, alpha_combined
FROM {strategy_steps}
