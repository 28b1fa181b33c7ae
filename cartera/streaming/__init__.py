"""Streaming feeds that incrementally update tables as input files arrive.

Rows can arrive months late and none may be dropped, so there are no watermarks. Unbounded state is
therefore kept in journals: a micro-batch looks up the keys it affects and writes only its changes.
Spark's state store holds only small aggregates. Every micro-batch is idempotent, so a feed resumes
from its checkpoint without losing or duplicating rows.
"""
