"""Physical plans: built-in expressions only, pruned scans, limited shuffles."""

from accesslake.operators import ingest, reports, traffic
from accesslake.sources.lines import LogTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _full(df) -> str:
    return df._jdf.queryExecution().toString()


def test_load_pipeline_runs_without_python(spark, odd):
    lines = LogTables(spark, odd).log_lines()
    for df in (ingest.transform_logs(lines), ingest.rejected_lines(lines),
               ingest.data_quality_summary(lines), traffic.status_class_daily(ingest.transform_logs(lines))):
        plan = _plan(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "ExistingRDD"):
            assert python_node not in plan


def test_parse_reads_only_the_line_text(spark, odd):
    plan = _full(ingest.dedup_records(LogTables(spark, odd).log_lines()))
    assert "ReadSchema: struct<value:string>" in plan


def test_dedup_combines_copies_before_its_shuffle(spark, odd):
    plan = _plan(ingest.dedup_records(LogTables(spark, odd).log_lines()))
    # Partial aggregation on the map side, then the exchange, then the final one.
    assert plan.count("HashAggregate") >= 2


def test_load_rebalances_by_day(spark, odd):
    records = ingest.transform_logs(LogTables(spark, odd).log_lines()).hint("rebalance", "date")
    assert "REBALANCE_PARTITIONS_BY_COL" in _plan(records)


def test_full_rank_has_no_window_over_whole_periods(spark, odd):
    counts = reports.count_hits(LogTables(spark, odd).loaded_logs(), "date", "ip")
    plan = _plan(reports.rank_within_period(counts, "date", "ip"))
    assert "Window [row_number()" not in plan
