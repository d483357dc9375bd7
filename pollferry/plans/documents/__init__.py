"""Build target records and documents without join fan-out.

Responses are deduplicated, only the latest core and question are used for each key, and each answer is joined only
to its own question.
"""
