"""Catalogue studies that are not part of either dashboard.

Unless a study states otherwise, raw rows are not deduplicated, items are deduplicated within each list, and
the `Unknown` placeholder is not counted as a person.
"""
