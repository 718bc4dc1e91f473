"""Composed plans (the dashboard) and runnable jobs over a dataset folder."""
