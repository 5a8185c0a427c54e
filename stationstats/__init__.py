"""stationstats: keyed-measurement summaries on Spark.

Reads ``station;value`` lines (landed text files or a table of their lines)
and typed reading feeds, computes per-station minimum, mean, maximum, exact
total and count, merges stored summaries without rescans, keeps the same
statistics current over streams of arriving files, and writes delimited
reports.  Everything is expressed with DataFrame built-ins so Catalyst and
whole-stage code generation do the work.
"""

__version__ = "0.1.0"
