"""Scalar column expressions. All of them run in the JVM and never raise on malformed input."""
