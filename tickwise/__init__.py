"""tickwise: price-series analytics on Spark.

Loads OHLCV candles in batches or as a stream, computes technical indicators
(moving averages, RSI, Bollinger Bands, volume spread analysis) for many
symbols in parallel, and turns a layered long/short rule into positions,
trades, equity curves and performance statistics.

Every operator is a function from DataFrame to DataFrame; importing the
package does no work and starts no Spark session.
"""

__version__ = "0.1.0"
