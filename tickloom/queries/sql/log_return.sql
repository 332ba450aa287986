SELECT ticker, date, logret_1d FROM {bar_features}
