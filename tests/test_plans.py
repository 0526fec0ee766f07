"""Physical-plan checks: scans read only the columns a job needs, and scoring adds no shuffle."""

import re

from verdant.plans import monitoring, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_columns(plan: str) -> list[set]:
    return [set(m.split(",")) for m in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]


def _names(cols: set) -> set:
    return {c.split("#")[0] for c in cols}


def test_monitoring_reads_four_columns(spark, data_dir):
    plan = _plan(monitoring.accuracy_by_version(spark, f"{data_dir}/sf0.001"))
    scans = _read_columns(plan)
    assert scans and all(_names(s) == {"specimen_id", "model_version", "prediction", "label"} for s in scans)


def test_logit_scoring_is_one_narrow_stage(spark, data_dir):
    plan = _plan(scoring.logit_score_table(spark, f"{data_dir}/sf0.001"))
    assert "Exchange" not in plan
    scans = _read_columns(plan)
    assert _names(scans[0]) == {"specimen_id", "sepal_length", "sepal_width", "petal_length", "petal_width"}
