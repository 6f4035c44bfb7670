"""Ready-made queries, each a function of a session and a warehouse folder that returns a DataFrame.

A query never changes the folder. One that stands for a job runs the job on a trial copy and returns
its outcome, which makes it a dry run. The `_sql` modules state the same results in DuckDB SQL for
the tests to compare with.
"""

from datetime import datetime

# The queries look at a fixed moment and year, so that their results are repeatable.
AS_OF = datetime(2025, 1, 1)
YEAR = 2023
