-- Every Friday gets a whole snapshot of its ticker, under a name of its own.
WITH accounts AS MATERIALIZED (SELECT * FROM {strategy_ledger}),
fridays AS (
    SELECT ticker, date AS friday, date || ticker AS snapshot, epoch_us(date + 3) AS cutoff
    FROM accounts
    WHERE isodow(date) = 5
),
known_bars AS MATERIALIZED (
    SELECT raw_bars.* REPLACE (snapshot AS ticker)
    FROM raw_bars JOIN fridays ON raw_bars.ticker = fridays.ticker
    WHERE epoch_us(loaded_at) < cutoff
),
texts AS (
    SELECT ingest_seq, ticker, id, date, title || '. ' || coalesce(description, '') AS text
    FROM {normalised_news}
),
known_news AS (
    SELECT snapshot, date, sentiment_score
    FROM {lexicon_scores}
    JOIN (SELECT ingest_seq, loaded_at FROM raw_news) USING (ingest_seq)
    JOIN fridays USING (ticker)
    WHERE epoch_us(loaded_at) < cutoff
    QUALIFY row_number() OVER (PARTITION BY snapshot, id ORDER BY ingest_seq) = 1
),
daily AS (SELECT snapshot AS ticker, date, avg(sentiment_score) AS mean FROM known_news GROUP BY ALL),
panel AS (WITH raw_bars AS (SELECT * FROM known_bars) SELECT * FROM {returns_panel}),
features AS (
    SELECT *, coalesce(mean, 0) AS sent_mean FROM panel LEFT JOIN daily USING (ticker, date), {default_config}
),
alphas AS (SELECT * FROM {configured_signals}),
decisions AS (
    SELECT f.ticker, date, alpha_combined AS known_alpha, target_weight_raw AS known_target
    FROM {configured_sizing} AS s JOIN fridays AS f ON s.ticker = snapshot AND date = friday
),
targets AS MATERIALIZED (
    SELECT ticker, date, 0 AS ingest_seq, ret_1d, exec_cost_bps, known_alpha, known_target,
           accounts.target_weight_raw AS hindsight_target, nav AS hindsight_nav,
           coalesce(known_target, 0) AS target_weight_raw,
           config.* REPLACE (if(known_target IS NULL, 0, max_turnover) AS max_turnover)
    FROM accounts LEFT JOIN decisions USING (ticker, date), {default_config} AS config
)
SELECT ticker, date, known_alpha, known_target, position_weight AS known_weight, nav AS known_nav,
       hindsight_target, hindsight_nav
FROM {booked_accounts}
WHERE isodow(date) = 5
