"""Preparation of language-model training data as Spark jobs.

Each module holds one operator with a general DataFrame interface; ``jobs``
applies them to whole tables and returns one compact row per record.
"""
