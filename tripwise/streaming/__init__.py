"""Structured Streaming jobs: preprocessing, per-entity window jobs, the aggregate consumer
(lifetime totals and the expiring serving table), exact streaming totals and re-read
removal. Each job checkpoints to a caller-given folder and resumes from it after a stop."""
