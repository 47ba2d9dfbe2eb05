"""Predefined queries, each taking a SparkSession and a dataset directory.

Queries never modify their input dataset. Those that write tables use a scratch warehouse under
the session's checkpoint directory; the underlying jobs also accept a persistent warehouse.
"""
