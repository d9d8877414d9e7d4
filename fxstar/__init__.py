"""fxstar: a Spark-native daily price warehouse.

Turns landed exchange-rate payloads and daily price feeds into cleaned,
currency-converted product rows, loads them into a star schema with a Type 2
slowly changing product dimension and an append-only fact table, and reports
on every step. Every operator is a function from DataFrames to a DataFrame so
that Catalyst plans the whole job; I/O happens only at the edges.
"""

__version__ = "0.1.0"
