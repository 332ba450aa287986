SELECT ticker, date, adv_shares_20d FROM {returns_panel}
