"""Runnable jobs. Each module has a ``main`` for ``spark-submit`` or ``python -m forumlex``."""
