"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job has a `follow_...` function that starts it and a reader for its table. Rows can arrive weeks
late and must still be processed, so there are no watermarks and state is never evicted from the state
store. A job restarted with the same output directory resumes from its checkpoint.
"""
