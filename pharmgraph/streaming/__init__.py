"""Incremental jobs: drug records landing as files, extracted as they arrive."""
