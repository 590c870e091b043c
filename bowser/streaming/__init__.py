"""Structured Streaming jobs over landed documents and consumer lookups.

Each job reads a landing folder as a file stream (oldest files first), and
either upserts every micro-batch into keyed tables through ``foreachBatch`` or
keeps running aggregates.  Progress is checkpointed, and every sink write is
an order-based or keyed merge, so a micro-batch re-executed after a failure or
a restart changes nothing.
"""
