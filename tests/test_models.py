"""Test fitted models against naive reference implementations or on held-out data."""

from dataclasses import replace
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.rows import config_table, table, collect_sorted_tuples, values, weekdays
from tickloom.analytics.sweeps import parameter_sweep
from tickloom.config import StrategyConfig
from tickloom.errors import NotConverged
from tickloom.models import forecasts, hidden_regimes, text_classifier
from tickloom.models.calibration import vol_target_calibration
from tickloom.models.risk_parity import risk_parity_allocation
from tickloom.operators.cleaning import clean_news
from tickloom.operators.ledger import position_ledger
from tickloom.operators.metrics import performance_metrics
from tickloom.operators.sentiment import score_news
from tickloom.queries import expand_sql, fits, load_sql
from tickloom.queries.common import (
    default_strategy,
    build_feed_ledger,
    load_lexicon_classifier,
)
from tickloom.schemas import SIGNALS
from tickloom.sources.inputs import Inputs

TEST_FROM = pd.Timestamp(fits.TEST_FROM)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def model_path(tmp_path):
    return str(tmp_path / "model")


def query_to_pandas(query_name, data_dir):
    return run_sql(load_sql(query_name), data_dir).to_pandas(date_as_object=False)


def labelled_signals(data_dir):
    signals = query_to_pandas("alpha_signals", data_dir).sort_values(["ticker", "date"])
    signals["label_date"] = signals.groupby("ticker")["date"].shift(-5)
    return signals.dropna(subset=["alpha_combined", "fwd_ret_5d"])


def with_intercept(signals):
    return np.column_stack([np.ones(len(signals)), signals[SIGNALS]])


def test_walk_forward_ridge_matches_least_squares(spark, data_dir):
    signals = labelled_signals(data_dir)
    results = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            fits.walk_forward_return_model(spark, data_dir)
        )
    }
    statement = "WITH history AS (SELECT * FROM {returns_panel}) SELECT * FROM {splits_of_history}"
    splits = run_sql(expand_sql(statement), data_dir).to_pandas(date_as_object=False)
    assert len(results) == len(splits) > 0
    for split in splits.itertuples():
        ticker_signals = signals[signals.ticker == split.ticker]
        train = ticker_signals[ticker_signals.label_date <= split.train_end]
        test = ticker_signals[
            ticker_signals.date.between(split.test_start, split.test_end)
        ]
        design = np.vstack([with_intercept(train), np.eye(4)[1:]])
        coefs = np.linalg.lstsq(design, np.append(train.fwd_ret_5d, [0, 0, 0]))[0]
        rmse = ((test.fwd_ret_5d - with_intercept(test) @ coefs) ** 2).mean() ** 0.5
        actual = np.array(results[split.ticker, split.split_no], dtype=float)
        np.testing.assert_allclose(
            actual, [len(train), len(test), *coefs, rmse], rtol=0, atol=1e-10
        )


def test_split_without_usable_rows_has_no_model(spark):
    days = weekdays(3)
    schema = ", ".join(
        f"{name} double" for name in (*SIGNALS, "alpha_combined", "fwd_ret_5d")
    )
    alphas = table(
        spark, f"ticker string, date date, {schema}", [("T", day) for day in days]
    )
    bounds = "train_start date, train_end date, test_start date, test_end date"
    splits = table(
        spark, f"ticker string, split_no int, {bounds}", [("T", 1, *days, days[2])]
    )
    fitted = forecasts.walk_forward_return_model(alphas, splits)
    assert collect_sorted_tuples(fitted) == [
        ("T", 1, 0, 0, None, None, None, None, None)
    ]


def test_gate_weights_match_coordinate_descent(spark, data_dir):
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(fits.learned_gate_weights(spark, data_dir))
    }
    assert len(actual) == 2
    for regime, signals in labelled_signals(data_dir).groupby("regime"):
        train, test = (
            signals[signals.label_date < TEST_FROM],
            signals[signals.date >= TEST_FROM],
        )
        x = (train[SIGNALS] - train[SIGNALS].mean()).to_numpy()
        gram = x.T @ x + np.eye(3)
        xty = x.T @ train.fwd_ret_5d
        coefs = np.zeros(3)
        for _, k in product(range(500), range(3)):
            coefs[k] = max(0.0, coefs[k] + (xty[k] - gram[k] @ coefs) / gram[k, k])
        weights = coefs / (coefs.sum() or np.nan)
        blends = [test[SIGNALS] @ weights, test.alpha_combined]
        expected = [
            len(train),
            len(test),
            *weights,
            *(b.corr(test.fwd_ret_5d) for b in blends),
        ]
        np.testing.assert_allclose(
            np.array(actual[regime], dtype=float), expected, atol=1e-9
        )


def test_gate_backtest_matches_strategy_run_with_same_weights(spark, sample_dir):
    weights = {
        row[0]: row[3:6]
        for row in collect_sorted_tuples(fits.learned_gate_weights(spark, sample_dir))
    }
    learned_gate = {regime: w for regime, w in weights.items() if None not in w}
    results = fits.learned_gate_backtest(spark, sample_dir)
    strategy = default_strategy(spark, sample_dir)
    assert learned_gate
    for name, gate in {"default": {}, "learned": learned_gate}.items():
        targets = replace(strategy, config=StrategyConfig().with_gate(gate)).targets()
        holdout_targets = targets.where(F.col("date") >= fits.TEST_FROM)
        expected = performance_metrics(position_ledger(holdout_targets))
        actual = results.where(F.col("gate") == name).drop("gate", "return_change")
        assert_same_rows(actual, expected.select(actual.columns))


def test_direction_model_matches_logistic_regression_and_reloads(
    spark, sample_dir, model_path
):
    signals = labelled_signals(sample_dir)
    train = signals[signals.label_date < TEST_FROM]
    test = signals[signals.date >= TEST_FROM]
    x, coefs = with_intercept(train), np.zeros(4)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ coefs))
        coefs += np.linalg.solve(
            (x.T * p * (1 - p)) @ x, x.T @ ((train.fwd_ret_5d > 0) - p)
        )

    alphas = default_strategy(spark, sample_dir).signals()
    scored = forecasts.return_direction_model(alphas, fits.TEST_FROM, model_path)
    actual = values(
        scored.where(F.col("went_up").isNotNull()), "up_probability", "ticker", "date"
    )
    np.testing.assert_allclose(
        actual, 1 / (1 + np.exp(-with_intercept(test) @ coefs)), atol=1e-3
    )

    holdout_df = spark.createDataFrame(test[SIGNALS].head(1))
    rescored = forecasts.with_up_probability(holdout_df, PipelineModel.load(model_path))
    assert values(rescored, "up_probability") == pytest.approx(actual[:1])


def test_direction_model_predicts_even_odds_without_both_classes(
    spark, awkward_dir, model_path
):
    alphas = default_strategy(spark, awkward_dir).signals()
    scored = forecasts.return_direction_model(alphas, date(2000, 1, 1), model_path)
    assert set(values(scored, "up_probability")) == {0.5}
    assert PipelineModel.load(model_path).stages == []


def test_trained_classifier_outperforms_lexicon_on_holdout(
    spark, sample_dir, model_path
):
    inputs = Inputs(spark, sample_dir)
    news = clean_news(inputs.raw_news())
    holdout = text_classifier.train_sentiment_classifier(
        news,
        inputs.news_labels(),
        load_lexicon_classifier(inputs),
        fits.TEST_FROM,
        model_path,
    ).toArrow()
    statement = expand_sql(
        "SELECT * FROM {labelled_articles} WHERE date >= DATE '2023-01-01'"
    )
    assert_same_rows(
        holdout.drop_columns("predicted_score"), run_sql(statement, sample_dir)
    )
    labelled = holdout.to_pandas().dropna()
    scores = labelled[["baseline_score", "predicted_score"]]
    accuracy = scores.eq(labelled.true_score, axis=0).mean()
    assert accuracy.predicted_score >= max(0.8, accuracy.baseline_score + 0.05)

    rescored = score_news(news, PipelineModel.load(model_path))
    predicted = set(zip(labelled.id, labelled.predicted_score, strict=True))
    assert predicted <= set(collect_sorted_tuples(rescored, "id", "sentiment_score"))


@pytest.mark.parametrize(
    ("scores", "learned"), [([], 0.0), ([-1], -1.0), ([1, 1], 1.0)]
)
def test_classifier_handles_missing_classes(spark, scores, learned):
    examples = table(
        spark, "title string, true_score int", [("word", score) for score in scores]
    )
    model = text_classifier.fit_text_classifier(examples)
    scored = score_news(table(spark, "title string", [("other",), ("",)]), model)
    assert values(scored, "sentiment_score") == [learned] * 2


def state_path_probabilities(returns, deviations, transitions):
    """Return all hidden state paths and their posterior probabilities given ``returns``."""
    paths = np.array(list(product((0, 1), repeat=len(returns))))
    log_probs = (
        -0.5 * (returns / deviations[paths]) ** 2 - np.log(deviations[paths])
    ).sum(axis=1)
    log_probs += np.log(transitions[paths[:, :-1], paths[:, 1:]]).sum(axis=1)
    weights = np.exp(log_probs - log_probs.max())
    return paths, weights / weights.sum()


def test_hidden_regimes_match_brute_force_path_enumeration(spark, model_path):
    rng = np.random.default_rng(4)
    sequences = {
        "A": rng.normal(0, 0.01, 9),
        "B": rng.normal(0, 0.04, 6),
        "C": np.zeros(1),
    }
    sequences["B"][3] = -5.0
    deviations = np.array([0.01, 0.03])
    transitions = np.array([[0.95, 0.05], [0.05, 0.95]])
    for _ in range(5):
        transition_counts = np.zeros((2, 2))
        state_counts = np.zeros(2)
        sum_squares = np.zeros(2)
        for returns in sequences.values():
            for path, weight in zip(
                *state_path_probabilities(returns, deviations, transitions), strict=True
            ):
                np.add.at(transition_counts, (path[:-1], path[1:]), weight)
                np.add.at(state_counts, path, weight)
                np.add.at(sum_squares, path, weight * returns**2)
        deviations = np.sqrt(sum_squares / state_counts)
        transitions = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    rows, expected = [], []
    for ticker, returns in sequences.items():
        for n_obs, day in enumerate(weekdays(len(returns)), 1):
            paths, weights = state_path_probabilities(
                returns[:n_obs], deviations, transitions
            )
            rows.append((ticker, day, returns[n_obs - 1]))
            expected.append(
                (weights @ paths[:, -1], weights @ deviations[paths[:, -1]])
            )
    panel = table(spark, "ticker string, date date, logret_1d double", reversed(rows))
    actual = collect_sorted_tuples(
        hidden_regimes.hidden_regime_model(panel, model_path)
    )
    np.testing.assert_allclose(
        [row[2:] for row in actual], expected, rtol=0, atol=1e-10
    )
    saved_model = hidden_regimes.RegimeModel.load(spark, model_path)
    np.testing.assert_allclose(saved_model.transitions, transitions, rtol=0, atol=1e-10)


def test_hidden_regimes_use_fallback_parameters_with_insufficient_data(spark):
    model = hidden_regimes.fit_regime_model(
        table(spark, "returns array<double>", [([0.0],)]), 1
    )
    np.testing.assert_array_equal(
        model.transitions, hidden_regimes.INITIAL_MODEL.transitions
    )
    np.testing.assert_array_equal(model.deviations, [hidden_regimes.MIN_DEVIATION] * 2)


def test_risk_parity_gives_equal_risk_contributions(spark, data_dir):
    ledger = query_to_pandas("position_ledger", data_dir)
    returns = ledger.pivot_table(
        "strategy_ret_1d", "date", "ticker", "sum", fill_value=0.0
    )
    returns = returns.loc[
        :, (ledger.groupby("ticker").size() >= 60) & (returns.std() > 1e-6)
    ]
    covariance = (returns.cov() + np.diag(returns.var())).to_numpy() / 2
    actual = (
        fits.risk_parity_allocation(spark, data_dir)
        .orderBy("ticker")
        .toArrow()
        .to_pandas()
    )
    assert list(actual.ticker) == list(returns.columns)
    np.testing.assert_allclose(actual.daily_vol, returns.std(), rtol=1e-12)
    weights = actual.capital_share.to_numpy()
    risk_contributions = weights * (covariance @ weights)
    assert weights.min() > 0 and weights.sum() == pytest.approx(1, abs=1e-12)
    np.testing.assert_allclose(
        risk_contributions, risk_contributions.mean(), rtol=1e-10
    )


def test_risk_parity_handles_thousands_of_dates(spark):
    rng = np.random.default_rng(8)
    returns = rng.normal(0, 0.01, (4, 3_500)) + rng.normal(0, 0.01, 3_500) * [
        [1],
        [2],
        [-1],
        [0],
    ]
    keys = list(product("ABCD", weekdays(3_500)))
    rows = [(*key, value) for key, value in zip(keys, returns.ravel(), strict=True)]
    ledger = table(spark, "ticker string, date date, strategy_ret_1d double", rows)
    weights = np.array(
        values(risk_parity_allocation(ledger), "capital_share", "ticker")
    )
    risk_contributions = weights * (
        (np.cov(returns) + np.diag(returns.var(axis=1, ddof=1))) @ weights
    )
    np.testing.assert_allclose(
        risk_contributions, risk_contributions.mean(), rtol=1e-10
    )


def test_risk_parity_raises_when_not_converged(spark, sample_dir):
    with pytest.raises(NotConverged):
        risk_parity_allocation(build_feed_ledger(spark, sample_dir), max_steps=1)


def test_calibrated_volatility_matches_backtest(spark, awkward_dir):
    strategy = default_strategy(spark, awkward_dir)
    calibrations = vol_target_calibration(strategy.signals()).collect()
    calibrations += vol_target_calibration(
        strategy.signals(), wanted_vol=1e-4
    ).collect()
    assert {row.status for row in calibrations} == {
        "solved",
        "unreachable",
        "too_volatile",
    }

    targets = sorted({0.1, *(row.vol_target for row in calibrations)})
    configs = config_table(spark, ({"vol_target": target} for target in targets))
    sweep_results = parameter_sweep(strategy.features(), configs).collect()
    backtest_vols = {
        (row.ticker, targets[row.config_id]): row.annual_vol for row in sweep_results
    }
    for row in calibrations:
        assert row.default_vol == pytest.approx(
            backtest_vols[row.ticker, 0.1], abs=1e-12
        )
        assert row.achieved_vol == pytest.approx(
            backtest_vols[row.ticker, row.vol_target], abs=1e-12
        )
        assert row.status != "solved" or abs(row.achieved_vol - 0.1) <= 1e-4


def test_sweep_supports_over_a_thousand_configs(spark):
    schema = (
        "ticker string, date date, close double, ret_1d double, adv_dollars_20d double"
    )
    rows = [("T", day, 1, 0) for day in weekdays(3)]
    features = table(spark, f"{schema}, sent_mean double", rows)
    overrides = [
        {"initial_capital": 1 + n, "mom_lookback": 1 + n % 300} for n in range(1_200)
    ]
    sweep_results = parameter_sweep(features, config_table(spark, overrides))
    assert values(sweep_results, "final_nav", "config_id") == list(range(1, 1_201))
