"""blotter: incident-report analytics on Spark.

Cleans raw police incident reports, summarises them by place, time and
category, ranks districts, scores incidents with a rule-based composite risk
and a random forest, and prepares the filtered figures, samples and density
grids that maps and dashboards draw. Every operator is a function from
DataFrame (or Column) to DataFrame (or Column), so steps chain with
``DataFrame.transform`` and Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
