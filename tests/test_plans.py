"""Physical plans: filters reach the scan, no Python evaluation, one pass for
all percentile groups, partial aggregation before the shuffle."""

import datetime as dt

from cardspend.operators import summaries as A
from cardspend.plans import from_tables
from cardspend.plans.inputs import load_history


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_cut_reaches_the_scan(spark, data_root):
    plan = plan_of(from_tables.daily_summary(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(date), LessThan(date,2016-06-15)]" in plan


def test_no_python_evaluation_in_jobs(spark, data_root):
    root = f"{data_root}/sf0.01"
    for job in (from_tables.enrich_transactions, from_tables.budget_status, from_tables.top_categories_vs_peers,
                from_tables.daily_series, from_tables.coalesce_same_second, from_tables.quarantine_invalid_rows):
        plan = plan_of(job(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_percentiles_are_one_partially_aggregated_pass(spark, data_root):
    history = load_history(spark, f"{data_root}/sf0.01", before=dt.date(2016, 6, 15))
    plan = plan_of(A.quarterly_category_percentile(history))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_percentile_approx" in plan


def test_summaries_combine_before_the_shuffle(spark, data_root):
    plan = plan_of(from_tables.monthly_summary_all_users(spark, f"{data_root}/sf0.01"))
    assert "partial_sum" in plan and "partial_max" in plan


def test_json_is_parsed_once_per_line(spark, data_root):
    plan = plan_of(from_tables.enrich_transactions(spark, f"{data_root}/sf0.01"))
    assert plan.count("from_json") == 1
