SELECT ingest_seq, ticker, date, rolling_sharpe_63d FROM {tearsheet_series}
