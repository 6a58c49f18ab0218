"""Spark-native analytics for regional income panels.

A panel is a table of *period x entity* rows (year, state) with a region,
a mean income, a population weight and a yearly reference wage.  The package
turns raw deliveries (CSV lines, area-level estimates, change feeds) into a
validated panel and computes trends, rankings, growth, dispersion and
dashboard measures as lazy DataFrame plans that Catalyst optimises.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
