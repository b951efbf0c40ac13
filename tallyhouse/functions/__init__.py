"""Helpers that build scalar Spark SQL expressions as strings.

Contracts expand to hundreds of expression nodes. Passing them to Spark as a string takes one JVM call,
whereas building them from ``Column`` objects takes several calls per node.
"""
