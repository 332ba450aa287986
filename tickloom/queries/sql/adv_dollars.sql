SELECT ticker, date, adv_dollars_20d FROM {returns_panel}
