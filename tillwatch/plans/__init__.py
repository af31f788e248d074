"""Runnable jobs. Each takes a session and a data folder, wires sources to operators, and returns its result.

Jobs that store something take a ``folder``; without one they use a new folder in the shared checkpoint
directory. The ``sql`` folder states the same results in plain SQL, as an independent check.
"""
