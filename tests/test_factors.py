"""The risk model matches a singular value decomposition (SVD) of the full returns matrix."""

import numpy as np

from tests.compare import run_sql
from tests.rows import table, collect_sorted_tuples, weekdays
from tickloom.models.factors import fit_factor_model
from tickloom.queries import fits, load_sql

PANEL_SCHEMA = "ticker string, date date, logret_1d double"


def test_loadings_match_in_memory_svd(spark, sample_dir):
    panel = run_sql(load_sql("returns_panel"), sample_dir).to_pandas()
    wide = panel.pivot(index="date", columns="ticker", values="logret_1d")
    wide = wide.loc[:, (wide.count() >= 60) & (wide.std() > 1e-6)]
    centred = (wide - wide.mean()).fillna(0).to_numpy()
    left_vectors, singular_values, _ = np.linalg.svd(
        (centred / np.linalg.norm(centred, axis=0)).T, False
    )
    loadings = (left_vectors * singular_values)[:, :5]
    loadings *= np.sign(loadings.sum(axis=0))

    actual = collect_sorted_tuples(fits.factor_risk_model(spark, sample_dir))
    assert [row[0] for row in actual] == list(wide.columns)
    expected = np.column_stack([wide.std(), loadings, 1 - (loadings**2).sum(axis=1)])
    np.testing.assert_allclose([row[1:] for row in actual], expected, atol=1e-8)


def test_factors_beyond_matrix_rank_are_zero(spark):
    daily_returns = list(
        zip(weekdays(60), np.random.default_rng(1).normal(0, 0.01, 60))
    )
    betas = {"A": 1, "B": 3, "C": -1, "FLAT": 0}
    rows = [
        (ticker, day, beta * ret)
        for ticker, beta in betas.items()
        for day, ret in daily_returns
    ]
    rows += [("SHORT", *observation) for observation in daily_returns[1:]]
    model = fit_factor_model(table(spark, PANEL_SCHEMA, rows), n_factors=2)
    actual = collect_sorted_tuples(
        model.loadings, "ticker", "loading_1", "loading_2", "specific_share"
    )
    assert [row[0] for row in actual] == ["A", "B", "C"]
    expected = [(1, 0, 0), (1, 0, 0), (-1, 0, 0)]
    np.testing.assert_allclose([row[1:] for row in actual], expected, atol=1e-9)
    factors = np.array([row[1:] for row in collect_sorted_tuples(model.factors)])
    np.testing.assert_allclose(factors.T @ factors, [(1, 0), (0, 0)], atol=1e-9)


def test_empty_panel_produces_empty_model(spark):
    model = fit_factor_model(table(spark, PANEL_SCHEMA, []))
    assert model.factors.collect() == model.loadings.collect() == []
