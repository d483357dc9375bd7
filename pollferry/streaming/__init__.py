"""Structured Streaming jobs that process files as they arrive in an export folder.

Each job checkpoints to ``output/checkpoint``. By default, it processes all available files, stops and returns
its result. Rerunning with the same ``output`` resumes from the checkpoint, including after a crash. Set
``every_seconds`` to keep it running on a processing-time trigger. ``files_per_batch`` limits the micro-batch size.

No job uses a watermark: duplicates and late rows can arrive with any delay, and no row may be double-counted or lost.
"""
