"""Structured Streaming jobs: ledger ingest as exports land, and hourly basket
and occupancy tables kept current as rows arrive.

All three use ``foreachBatch`` with writes that are idempotent per batch id, so
a restart from the checkpoint replays at most the last batch without
duplicating anything. Hourly tables are upserted as a change log: each batch
writes the new value of every site-hour it touched (or a tombstone), and the
current table is the newest row per key.
"""
