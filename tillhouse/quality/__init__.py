"""Validation rules, quality gates and cross-table audits."""
