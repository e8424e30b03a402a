"""Runnable jobs over a data folder, and the restartable full refresh."""
