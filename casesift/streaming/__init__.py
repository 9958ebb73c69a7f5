"""Structured Streaming jobs that incrementally update cases, scores, tests and leaderboards as files arrive."""
