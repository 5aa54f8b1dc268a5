"""barsmith: price time-series analytics and return forecasting on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function over many
tickers at once.  Series are keyed by ``ticker`` and ordered by a time column
(``date`` for daily bars, ``ts`` for intraday bars) with ``seq`` as the
tie-breaker, so results never depend on physical row order.
"""

__version__ = "0.1.0"
