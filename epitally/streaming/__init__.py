"""Streaming jobs that incrementally update tables as files arrive.

Data can be revised weeks later, so streams use no watermarks and never drop late records. Results
are independent of arrival order and micro-batch boundaries. A job restarted with the same
``out_dir`` resumes from its checkpoint, and all writes are idempotent.
"""
