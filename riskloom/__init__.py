"""Batch and streaming fraud-risk scoring of card payments on Spark."""

from riskloom.config import DEFAULT_RULES, RuleConfig

__all__ = ["DEFAULT_RULES", "RuleConfig"]
__version__ = "0.1.0"
