"""Structured Streaming jobs: ingest, export, merge and reports as rows arrive.

Each job returns a started ``StreamingQuery`` whose progress is kept in its
checkpoint folder, so a stopped query started again on the same checkpoint
and outputs resumes where it left off. Batch outputs are written by batch id
and replaced whole when a batch is replayed, so no batch lands twice.
"""
