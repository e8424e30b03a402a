"""ledgerscope: risk analytics over EVM chain activity, built as Spark DataFrame jobs.

From raw transactions, traces, event logs, token transfers and liquidity events the
library derives address, token and pool features, clusters addresses to find outliers,
forecasts each token's daily activity, finds similar contracts by vector search and
publishes alert tables with short explanations.

Layout:
    sources/    declared input schemas, table readers and snapshot/history writers
    functions/  column-expression helpers (hex decoding, UTC day windows, hashing, formats)
    operators/  DataFrame-in, DataFrame-out building blocks of the pipeline
    plans/      runnable jobs over a data folder and the restartable full refresh
    streaming/  Structured Streaming forms of the daily counters and the swap tagger
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
