"""Composed jobs: the engine run, the strict script run, the demo and dashboard refresh, and
one function per job taking (spark, data_dir)."""
