"""Streaming jobs that incrementally update stored tables as downloads and files arrive.

Each call processes all available input and returns the table. Calling again with the same ``out_dir`` resumes from the
checkpoint, whether the previous run succeeded or failed. No job uses a watermark: publishers revise figures that are
decades old and downloads arrive months late, so late data must never be dropped.
"""
