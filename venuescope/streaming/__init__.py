"""Structured Streaming versions of the loads: file-source streams with
checkpointed progress and exactly-once effects through batch-id-keyed
commits (see `sinks`)."""
