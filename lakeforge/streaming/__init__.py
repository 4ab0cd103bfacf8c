"""Incremental pipelines on Structured Streaming: file ingestion, stream-static
enrichment, complete-mode aggregates and change-data-capture folds. Every
streaming write has its own checkpoint and runs with ``availableNow``, so a
run processes everything that has landed, stops, and a later run resumes where
it left off."""
