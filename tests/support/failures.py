"""Fault injection: fail each task's first attempt after it has emitted all its batches."""

from pyspark import TaskContext


def inject_one_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)
