"""The named jobs: clean line sets, analytics and the store reports."""
