SELECT * FROM {bar_features} WHERE ret_1d IS NOT NULL
