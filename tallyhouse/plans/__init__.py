"""The business jobs, one package per subject.

A package's modules turn DataFrames into DataFrames or store them. Most packages also have
``queries``, which offers each result as a function of a session and a data folder, and ``sql``,
which states the same results in DuckDB's dialect for the tests to compare with.
"""

from datetime import datetime

# No job reads the clock, so any run can be repeated. This run time applies where none is given.
DEFAULT_RUN_TIME = datetime(2024, 10, 1)
DEFAULT_RUN_DATE = DEFAULT_RUN_TIME.date()
