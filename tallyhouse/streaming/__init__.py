"""Structured Streaming jobs that incrementally update tables from the call log and the enrolment feed.

Rows may be duplicated or arrive months late, and none may be dropped, so there is no watermark and state never
expires. State that needs random access by key lives in Spark's state store. State whose key correlates with arrival
time, such as a day, lives in tables that are committed with the results. Each job's result is independent of arrival
order, batching and restarts.
"""
