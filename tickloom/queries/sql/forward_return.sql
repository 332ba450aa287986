SELECT ticker, date, fwd_ret_5d FROM {bar_features}
