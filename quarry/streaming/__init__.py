"""Structured Streaming jobs: file-stream sources, exactly-once per-batch outputs
with compaction, the streaming forms of the word, flight and hashtag jobs, and
long-running feeds over landing folders (``quarry.streaming.feeds``)."""
