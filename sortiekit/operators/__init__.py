"""DataFrame operators over mission records.

Each operator takes DataFrames and column names and returns a DataFrame; none
collects rows to the driver except where a result is bounded by design (a
vocabulary whose width is checked first, a model's few metrics).
"""
