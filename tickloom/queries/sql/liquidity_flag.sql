SELECT ticker, date, liquidity_ok FROM {strategy_steps}
