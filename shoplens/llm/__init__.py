"""Preparing text for language-model training: filtering, deduplication, mixing, encoding.

Every module holds one operator; ``queries`` applies them to whole tables.
"""
