SELECT ticker, date, vol_21d FROM {returns_panel}
