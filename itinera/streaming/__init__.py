"""Streaming jobs that incrementally update warehouse tables as deliveries arrive.

Deliveries can arrive weeks late and must still be included, so no stream uses a watermark. Unbounded
state is therefore stored in tables partitioned by date, and each batch reads and writes only the
affected dates. Every batch is idempotent, so a stream resumes from its checkpoint without losing or
duplicating rows.
"""
