"""The all-workloads job runs every workload in order and saves each whole result."""

from __future__ import annotations

from tabletrends.plans import workloads


def test_all_workloads_in_order_with_whole_outputs(spark, sf0001):
    summary = workloads.run_all_workloads(spark, sf0001).orderBy("step").collect()
    assert [r.workload for r in summary] == [name for name, _ in workloads.WORKLOADS]
    assert [r.step for r in summary] == list(range(1, len(workloads.WORKLOADS) + 1))
    for row, (_, job) in zip(summary, workloads.WORKLOADS):
        assert row.rows == job(spark, sf0001).count()
        assert spark.read.parquet(row.output).count() == row.rows
