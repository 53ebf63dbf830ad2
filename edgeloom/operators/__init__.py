"""Graph and text operators. Each is a function that takes DataFrames and returns a DataFrame.

An ``edges`` argument has the non-null bigint columns ``src`` (the follower) and ``dst`` (the
followee). It may contain duplicate rows and self-loops; each operator documents how it
handles them.
"""
