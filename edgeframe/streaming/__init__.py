"""Structured Streaming jobs for incoming edge-list files and the follow/unfollow change log."""
