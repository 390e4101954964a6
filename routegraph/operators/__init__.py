"""DataFrame operators: each takes DataFrames and returns a lazy DataFrame.

Only PageRank and model fitting run jobs when called; everything else is a
plan that Spark optimises and runs when the result is used.
"""
