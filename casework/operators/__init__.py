"""DataFrame-in, DataFrame-out operators: cleaning, versions, checks and analyses.

Tables with a row per request are joined with ``hint("merge")``. Spark judges a
table by the size of its compressed files, and would send millions of requests
through the driver to every executor because their columns compress well.
"""
