SELECT ticker, date,
       if(position_weight > lag(position_weight, 1, 0) OVER (PARTITION BY ticker ORDER BY date),
          'buy', 'sell') AS side,
       turnover, turnover * (nav + trade_cost) AS notional, notional / close AS shares, trade_cost,
       notional / nullif(adv_dollars_20d, 0) AS adv_share,
       abs(position_weight - target_weight_raw) > 1e-9 AS capped
FROM {strategy_accounts}
QUALIFY turnover > 1e-9
