"""An exact Jaccard self-join on word shingles, based on partitioning the shingle universe.

Implements Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins". ``join`` provides the entry points and ``segments`` the partitioning arithmetic.
``screening`` and ``allocation`` generate candidates, and ``verification`` compares them.
"""
