SELECT ticker, date, vol_scale FROM {strategy_steps}
