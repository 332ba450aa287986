-- Every step of sizing the table `alphas`, under the parameters on each row.
SELECT *,
       (coalesce(adv_dollars_20d, 0) >= min_adv_dollars)::BIGINT AS liquidity_ok,
       volatility * sqrt(252) AS annual_vol,
       max_position / (1 + exp(-coalesce(alpha_combined, 0))) AS base_weight,
       if(annual_vol <= 1e-6, 0, least(1, vol_target / annual_vol)) AS vol_scale,
       liquidity_ok * base_weight * vol_scale AS target_weight_raw,
       base_cost_bps + slip_bps + 10 * least(1, volatility / 0.03) AS exec_cost_bps
FROM alphas
