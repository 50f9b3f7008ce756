"""Reusable DataFrame transformations. None of them shuffles an entire group to a single task."""
