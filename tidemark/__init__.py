"""tidemark: market-data stream analytics on Spark.

Raw exchange feeds (trades, order-book changes, candles, tickers, mark prices,
funding, liquidations) land as broker records or websocket frames; tidemark
decodes them into typed tables, builds OHLCV candles at every exchange
interval, reconciles them with the exchange's own candles, flags whale trades
and watches feed health.  Every operator is a DataFrame transformation that
runs unchanged in batch jobs and in Structured Streaming.
"""
