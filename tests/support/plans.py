"""Capture and inspect the physical plans that a job executes."""

import re

# Matches cross joins, nested loop joins, row-at-a-time Python UDFs and unpartitioned windows.
# Eval type 101 is an Arrow-optimized row-at-a-time UDF; it is allowed when each row is an entire workbook.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|windowspecdefinition\(\S+ (ASC|DESC)"
    r"|Arguments: \[(?!decode_workbook).*\[pythonUDF.*\], 101\b"
)


def capture_physical_plans(spark, action) -> list[str]:
    """Run ``action`` and return the physical plans of all its queries, including table writes."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        newest_first = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )
        while newest_first.hasNext():
            yield newest_first.next()

    last_id = next((execution.executionId() for execution in iter_executions()), -1)
    action()
    plans = []
    for execution in iter_executions():
        if execution.executionId() <= last_id:
            break
        plans.append(execution.physicalPlanDescription())
    return plans
