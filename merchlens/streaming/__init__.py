"""Incremental jobs on Structured Streaming: KPI alerts and RFM features kept current.

Both use ``foreachBatch`` with stored tables versioned by batch id (see
``sources.stored``): the source offsets are logged in the checkpoint before a batch
runs, so a batch replayed after a crash sees the same rows and finds its version
already committed. Results therefore do not depend on batch boundaries, arrival order
or restarts.
"""
