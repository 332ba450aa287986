SELECT ticker, date, base_weight FROM {strategy_steps}
