SELECT ticker,
       list_position([
           'total_return', 'annual_return', 'annual_vol', 'sharpe', 'max_drawdown',
           'avg_turnover', 'total_cost', 'final_nav', 'win_rate', 'avg_daily_return'
       ], metric) AS line_no,
       metric, value, metric || ': ' || coalesce(printf('%.4f', value), 'nan') AS line
FROM {backtest_report} UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (ticker))))
