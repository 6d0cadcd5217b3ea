"""ivory: option-quote analytics on Spark.

Plain ``DataFrame -> DataFrame`` functions that clean vendor option quotes,
join them to a money-market rate curve and annual dividend yields, drop thin
option chains, solve implied volatility and add Black-Scholes-Merton fair value
and risk measures, plus the surface, arbitrage, portfolio and data-quality
reports built on top of them.

The package never creates a SparkSession; every function works on the
caller's session and DataFrames.
"""

__version__ = "0.1.0"
