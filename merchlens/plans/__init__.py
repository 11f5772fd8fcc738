"""Table-level entry points of every analysis and the whole jobs that chain them.

Each entry point takes a session and the folder holding the tables and returns a lazy
DataFrame. Jobs read with declared schemas, write their outputs, and return their
headline result.
"""
