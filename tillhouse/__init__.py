"""Retail customer analytics on Spark: from point-of-sale exports to a star schema and scores."""
