"""Operators for preparing text corpora: filtering, deduplication, encoding and packing.

Each module holds one operator: a general DataFrame function and the job that
applies it to whole tables of documents or pages.
"""
