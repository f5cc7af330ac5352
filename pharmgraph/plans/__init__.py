"""End-to-end jobs: the graph build and one job per published query."""
