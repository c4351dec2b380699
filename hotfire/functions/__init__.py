"""Spark SQL expression builders.

The builders take and return SQL strings, which Spark parses in a single call regardless of expression size. All
expressions compile to built-in functions and behave the same with ANSI mode on or off.
"""
