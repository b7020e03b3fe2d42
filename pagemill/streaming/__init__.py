"""Structured Streaming versions of the jobs: captured tables read as streams
of landing files, with state and progress checkpointed in the shared
checkpoint folder so a restart neither loses nor repeats rows."""
