"""Runnable jobs: each takes a session and the folder holding the source tables and
returns its result as a DataFrame. Jobs that write take their output folder as an
argument and default to a fresh folder under the shared scratch root."""
