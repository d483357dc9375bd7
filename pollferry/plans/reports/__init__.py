"""Reports on consultation results and ownership.

Responses are deduplicated, and only the latest version of every other document is used.
"""
