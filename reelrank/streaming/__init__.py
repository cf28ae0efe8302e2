"""Structured Streaming jobs over rating files as they arrive.

Progress and operator state live in each query's checkpoint folder, so a stopped query resumes
where it left off. Results that change over time are kept as changelogs: each micro-batch
appends the rows it changed, tagged with its batch id, and readers resolve the newest value per
key. A micro-batch that is re-run after a failure appends identical rows, which resolve to the
same value, so restarts neither lose nor double count.
"""
