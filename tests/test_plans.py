"""Physical plan checks: pushdown, pruning, partial aggregation, group limits, no Python."""

import pytest

from keytally.plans import line_jobs, posts, security


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


def test_keyword_job_splits_once_and_aggregates_partially(spark, small_dir):
    df = line_jobs.keyword_count_report(spark, small_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
    assert plan.count("lower(") == 1
    physical = _plan(df)
    assert "partial_count" in physical
    assert "Generate" in physical
    assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical
    assert "ReadSchema: struct<value:string>" in physical


def test_post_filter_reaches_scan(spark, small_dir):
    physical = _plan(posts.daily_keyword_counts(spark, small_dir))
    assert "EqualTo(event_kind,post)" in physical
    assert "WindowGroupLimit" in physical


@pytest.mark.parametrize("report", [posts.top_authors_per_keyword, posts.top_hashtags_per_day,
                                    posts.keyword_examples, posts.author_profile_latest])
def test_rankings_limit_groups_before_shuffle(spark, small_dir, report):
    physical = _plan(report(spark, small_dir))
    assert physical.count("WindowGroupLimit") >= 2


def test_security_reports_have_no_python(spark, small_dir):
    physical = _plan(security.attack_counts_by_hour_type(spark, small_dir))
    assert "EvalPython" not in physical and "FlatMapGroupsInPandas" not in physical
