"""Multi-step jobs that persist their results as committed snapshots:
loads, the label write-back, the feed merge and the end-to-end audit."""
