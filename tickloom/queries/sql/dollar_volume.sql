SELECT ticker, date, dollar_volume FROM {bar_features}
