"""What a query's plan says about its joins."""

import re


def broadcast_keys(df) -> set[str]:
    """Key lists of the joins that copy one whole side to every task, without column numbers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {re.sub(r"#\w+", "", keys) for keys in re.findall(r"BroadcastHashJoin \[(.*?)\], \[", plan)}
