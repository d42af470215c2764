"""What Spark plans for a job."""


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
