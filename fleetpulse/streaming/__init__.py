"""Structured Streaming versions of the live jobs.

Each job reads a table as a file stream and resumes from its checkpoint without
loss or repeats. Jobs that need the rows of a source in order keep them in the
state store, so rows may arrive in any order (see ``ordered``).
"""
