"""Structured Streaming jobs over activity arriving as daily files.

Every query keeps its progress and state in a checkpoint folder kept apart from its
sink. File sinks commit through their own metadata log, so a restarted query resumes
after the last committed micro-batch and readers never see a partial write. Running
summaries are kept current with ``foreachBatch`` upserts that are safe to repeat.
"""
