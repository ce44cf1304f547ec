"""Plan shape: exchanges of the scoring chain, pushdown, and no row-at-a-time Python."""

from __future__ import annotations

import re

from panelrank.plans import backtest, diagnostics, etf, loads
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobinPartitioning)\(?([^,\]]*)", plan)


def test_scoring_chain_has_three_exchanges(spark):
    plan = _plan(etf.robust_scores_signals(spark, data_dir("sf0.001")))
    kinds = _exchanges(plan)
    assert len(kinds) == 3, kinds
    assert [k[1].split("#")[0] for k in kinds] == ["trade_date", "ts_code", "ts_code"]
    assert plan.count("FlatMapGroupsInPandas") == 1


def test_projection_reaches_the_scan(spark):
    plan = _plan(loads.code_watermarks(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<ts_code:string,trade_date:string>" in plan


def test_snapshot_filter_is_pushed_below_the_join(spark):
    plan = _plan(loads.bar_snapshot_load(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(ts_code)" in plan


def test_no_row_at_a_time_python(spark):
    folder = data_dir("sf0.001")
    for df in (
        etf.loss_augmented_scores(spark, folder),
        backtest.equity_curves(spark, folder),
        diagnostics.qq_normal(spark, folder),
        loads.stock_incremental_load(spark, folder),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
