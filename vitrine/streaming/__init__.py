"""Incremental jobs with Structured Streaming: a file stream of landed
files or page captures, a checkpoint, and sinks that replace whole batches
or runs, so a restart or a full replay gives the result of one
uninterrupted run."""
