"""Utilities for mitigating data skew caused by hot keys."""
