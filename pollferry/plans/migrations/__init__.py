"""The four migrations to the target store's flat record schemas, with support for partial and resumable runs.

These schemas join answers, questions and statistics on the consultation key only, so records fan out, and
duplicate documents are not removed. See ``plans.documents`` for schemas without this fan-out.
"""
