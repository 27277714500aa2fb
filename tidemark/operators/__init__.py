"""Reusable DataFrame operators."""

from tidemark.operators.aggregates import distinct_count_by
from tidemark.operators.dedup import keep_first
from tidemark.operators.joins import bounded_broadcast, hot_keys, skew_safe_join

__all__ = ["distinct_count_by", "keep_first", "bounded_broadcast", "hot_keys", "skew_safe_join"]
