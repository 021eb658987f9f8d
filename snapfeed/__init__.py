"""Typed, validated snapshots of JSON and CSV feeds, built on Spark.

The library turns landed feed responses (HTTP payload tables and staged CSV
exports) into a published ``transactions`` table and roster greeting lines.
Every step is a plain function from DataFrame to DataFrame so that Catalyst
plans the whole job; only the HTTP fetch leaves the JVM.
"""

__all__ = ["schema"]
