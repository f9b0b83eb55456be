"""Structured Streaming jobs: exports arrive as files and results stay current.

Every stream keeps its progress in a checkpoint folder, so a restart resumes
where the last committed micro-batch ended. Outputs are append-only: rows go
to Spark's file sink, whose metadata log commits each batch exactly once and
hides partial files. Readers pick each source's latest export, so an earlier
export's rows are superseded without being deleted.
"""
