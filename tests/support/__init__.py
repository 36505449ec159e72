"""Test helpers and plain Python reference implementations used to verify the Spark jobs."""
