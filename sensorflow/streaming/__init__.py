"""Structured Streaming forms of the jobs: stateful trailing means,
watermarked hopping windows, the relay, the marker and the feature monitor."""
