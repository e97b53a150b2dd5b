"""Incremental jobs: the same results as the batch jobs, kept current while
rows arrive as files, surviving stops and restarts through checkpoints."""
