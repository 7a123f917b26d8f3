"""Structured Streaming jobs that update results incrementally as files arrive.

Each job monitors a table's folder, processes the available files, and returns the current result. Rerun it with the
same ``output_dir`` to resume. Late rows are never dropped, so no job uses a watermark.
"""
