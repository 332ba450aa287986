SELECT ticker, date, if(volatility > 0.02, 'risk_off', 'risk_on') AS regime FROM {forward_fill}
