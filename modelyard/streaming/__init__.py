"""Structured Streaming jobs that incrementally update stored results as files arrive.

Each job processes all available data and then stops. When rerun with the same output folder, it
resumes from its checkpoint without losing or duplicating data.
"""
