"""Streaming queries that incrementally update the batch tables as files arrive.

Posts can arrive years late, so no watermark could mark an hour as complete, and none is used.
State is kept in stored tables instead of executor memory: a micro-batch reads posts only for the affected
days and writes only the rows that may have changed. The final tables are independent of batch boundaries
and arrival order.
"""
