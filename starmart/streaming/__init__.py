"""Structured Streaming versions of the cleaning and loading jobs.

Each ``_writer`` function builds a stream for `starmart.streaming.running.start_stream` to run
continuously. Each ``stream_`` job processes all available data in an export folder and returns
the stored result. Rerunning it with the same output folder resumes from the checkpoint.

Late rows must never be dropped, so there are no watermarks and state is kept on disk.
"""
