"""Tables that Structured Streaming keeps up to date as event files arrive.

Late data is always accepted, so none of these jobs sets a watermark. Their state grows with the number of
keys and, for the daily funnel, which must deduplicate redelivered visits, with the number of visits. On a
cluster, use the RocksDB state store by setting ``spark.sql.streaming.stateStore.providerClass``.
"""
