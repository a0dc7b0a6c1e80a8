"""tillroll: sales analytics on Spark.

Loads sales lines, customers, points of sale and weather readings into
validated base tables, and publishes customer, product, trend and weather
marts from them. Every operation is a DataFrame function that runs on the
executors; see README.md for the jobs and how to run them.
"""

__version__ = "0.1.0"
