"""A/B test analysis.

A *unit* is a user within an experiment group; a user seen in two groups counts as two units. A
*comparison* is a row with ``group_a`` and ``group_b``. Tests take a table of comparisons, so that
one job can evaluate many, and return a row for each comparison even if it has no data.
"""
