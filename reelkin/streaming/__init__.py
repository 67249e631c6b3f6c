"""Structured Streaming jobs that incrementally update output tables as input files arrive.

Each job takes a session and the input directory, processes any new files and returns the current
snapshot of its output table. When restarted with the same ``output_dir``, it resumes from its
checkpoint. ``files_per_batch`` limits the micro-batch size, and a trigger ``interval`` such as
``"1 minute"`` keeps the job running instead of stopping once all available input is processed.

No job sets a watermark: late rows are never dropped, so state is retained for every key.
"""
