SELECT ticker, date, annual_vol, base_weight, vol_scale, target_weight_raw,
       CASE WHEN liquidity_ok = 0 THEN 'liquidity'
            WHEN annual_vol <= 1e-6 THEN 'no_volatility'
            WHEN vol_scale < 1 THEN 'vol_target'
            ELSE 'none' END AS limited_by
FROM {strategy_steps}
