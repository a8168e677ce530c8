"""Runnable jobs: each query as a function of (spark, source folder), and the
full refresh that publishes the warehouse."""
