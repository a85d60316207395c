"""tickerforge: a Spark warehouse for listed-company fundamentals and daily prices.

Landed vendor replies (listings, nested statement payloads, wide vendor tables,
quarterly payloads and price quotes) become conformed long statement tables, a
daily price table and 30 yearly ratios per company, all computed for every
ticker at once with DataFrames.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
