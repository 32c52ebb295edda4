"""Structured Streaming jobs that incrementally update the batch results as files arrive.

Each job reads one or two input directories and writes its results and checkpoints under an
``output`` directory. When restarted with the same directories, it resumes from its checkpoint and
replays any interrupted micro-batch without double counting.
"""
