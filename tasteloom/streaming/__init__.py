"""Structured Streaming jobs that incrementally update tables as files arrive.

They are called like the batch jobs. By default, a call processes all available files and returns
the table; calling it again with the same ``output_dir`` resumes from the checkpoint. Pass
``files_per_batch`` to limit micro-batch size, and ``interval`` (e.g. ``"1 minute"``) to keep running.
Results are independent of batch boundaries, arrival order and restarts.
"""
