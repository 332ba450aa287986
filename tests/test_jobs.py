"""Tests for job outputs, preconditions and recovery from interrupted runs."""

import csv
import json
import logging
import os
import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.compare import assert_same_rows
from tests.rows import table, values, weekdays
from tickloom import cli, schemas
from tickloom.analytics.sweeps import accepted_configs
from tickloom.errors import InvalidConfig, JobStopped, MissingInput
from tickloom.plans import stages
from tickloom.runtime import CHECKPOINT_SETTING, new_scratch_path, get_shared_dir
from tickloom.sources import workspace as datasets
from tickloom.sources.inputs import Inputs
from tickloom.sources.workspace import OutputWorkspace


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def list_part_files(workspace, dataset):
    return sorted(Path(workspace.path(dataset)).glob("part-*"))


@pytest.mark.parametrize(
    ("job", "earlier_job"),
    [
        (stages.build_panel, "clean"),
        (lambda workspace: stages.build_feature_store(workspace, None), "clean"),
        (stages.build_signals, "features"),
        (stages.export_alpha_report, "signals"),
        (stages.build_targets, "signals"),
        (stages.run_backtest, "targets"),
    ],
)
def test_missing_input_error_names_upstream_job(workspace, job, earlier_job):
    assert earlier_job in cli.JOBS
    with pytest.raises(MissingInput, match=f"run the '{earlier_job}' job first"):
        job(workspace)


@pytest.mark.parametrize("job", [stages.build_targets, stages.run_backtest])
def test_kill_switch_stops_job_before_any_io(workspace, job, monkeypatch):
    monkeypatch.setenv("KILL_SWITCH", "1")
    with pytest.raises(JobStopped):
        job(workspace)
    assert not Path(workspace.root).exists()


def test_export_is_sorted_across_files_and_skips_missing_columns(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    workspace = OutputWorkspace(session, str(tmp_path))
    rows = [
        (ticker, day, None, 1.0) for day in reversed(weekdays(30)) for ticker in "BA"
    ]
    schema = "ticker string, date date, alpha_trend double, close double"
    workspace.write(datasets.SIGNALS, table(session, schema, rows))
    stages.export_alpha_report(workspace)
    files = [
        part.read_text().splitlines()
        for part in list_part_files(workspace, datasets.ALPHA_REPORT)
    ]
    assert len(files) > 1 and {lines[0] for lines in files} == {
        "ticker,date,alpha_trend"
    }
    exported_rows = [row for lines in files for row in csv.reader(lines[1:])]
    assert exported_rows == sorted([ticker, str(day), ""] for ticker, day, *_ in rows)


def test_backtest_writes_all_report_outputs(workspace, inputs, caplog):
    caplog.set_level(logging.INFO, "tickloom")
    stages.run_backtest(workspace, inputs=inputs)
    assert "Rejected targets: BACK, FREE, PAID, UNDATED" in caplog.text
    assert "Walk-forward splits available: 10" in caplog.text
    ledger = workspace.read(datasets.LEDGER_CSV)
    assert_same_rows(ledger, workspace.read(datasets.LEDGER))
    assert ledger.columns == schemas.LEDGER.names
    assert workspace.read(datasets.TEARSHEET).count() == ledger.count()
    assert workspace.read(datasets.SUMMARY).count() == 60
    lines = "".join(
        part.read_text() for part in list_part_files(workspace, datasets.METRICS_JSON)
    )
    reports = {
        report["ticker"]: report for report in map(json.loads, lines.splitlines())
    }
    assert reports["ONE"]["sharpe"] is None and reports["CASH"]["final_nav"] == 100_000


def test_invalid_configs_are_logged_and_excluded(inputs, caplog):
    valid_configs = accepted_configs(inputs.strategy_configs())
    assert sorted(values(valid_configs, "config_id")) == [0, 1, 2, 3, 4]
    assert caplog.text.count("Rejected configuration") == 5
    assert "Rejected configuration 5: unknown rebalance_freq 'w-fri'" in caplog.text


def test_scratch_path_is_under_configured_directory(spark, tmp_path):
    session = Mock(
        sparkContext=spark.sparkContext, conf={CHECKPOINT_SETTING: str(tmp_path)}
    )
    assert Path(new_scratch_path(session)).parent == tmp_path


def test_cluster_requires_shared_directory_config():
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(InvalidConfig, match=CHECKPOINT_SETTING):
        get_shared_dir(Mock(sparkContext=context, conf={}))
