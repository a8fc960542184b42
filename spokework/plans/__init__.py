"""End-to-end jobs that read inputs, apply the operators and write the results.

Every job is safe to rerun after an interruption at any point.
"""
