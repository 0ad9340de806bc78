"""Streaming and incremental jobs: file streams with checkpoints, and batch-by-batch refreshes."""
