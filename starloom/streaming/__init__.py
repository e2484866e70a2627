"""Structured Streaming jobs that update warehouse tables as files land.

No stream uses a watermark: the CRM sends corrections months late, and a watermark would drop them. Results are
therefore independent of arrival order and micro-batch boundaries, and every stream resumes after a restart without
losing or duplicating rows.
"""
