"""Column-level building blocks: text parsing, the normal distribution and
Black-Scholes-Merton formulas, all as native Spark expressions, plus the
vectorised implied-volatility solver."""
