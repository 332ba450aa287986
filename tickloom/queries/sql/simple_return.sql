SELECT ticker, date, ret_1d FROM {bar_features}
