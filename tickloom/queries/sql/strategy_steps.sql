-- Every step from the feature store to the targets, under the default parameters.
WITH features AS (SELECT * FROM {feature_store}, {default_config}),
alphas AS (SELECT * FROM {configured_signals})
SELECT * FROM {configured_sizing}
