"""amaka: Spark-native analytics for multi-wave household surveys.

The library turns raw survey sections (cover pages, rosters, consumption
diaries, farm and business modules) into household consumption, income and
wealth accounts, links them into panels, summarises them with exact order
statistics and Gini coefficients, and fits grouped least-squares and
fixed-effects regressions such as the consumption insurance test.

Every job is a function from DataFrames (or a table folder) to a DataFrame;
the work runs on Spark executors and nothing row-level passes through the
Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
