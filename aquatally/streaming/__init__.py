"""Structured Streaming jobs that incrementally update tables as files arrive.

Estimates are revised years later, so the streams accept all late data and use no watermarks. Results are
independent of arrival order and micro-batch boundaries. Since state is never evicted, run these jobs in
a session that uses the RocksDB state store, as configured by ``session.build_session``.
"""
