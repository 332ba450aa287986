SELECT ticker, date, hl_range FROM {bar_features}
