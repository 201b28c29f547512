"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output directory, and returns the started query. The directory holds the
checkpoint and a stored table, which ``read_result`` reads; restarting a job with the same directory resumes it. With an
``interval`` the job keeps running; without one it processes the available data and stops. No job uses a watermark,
because receivers can deliver rows days late and none may be dropped.
"""
