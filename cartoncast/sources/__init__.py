"""Readers for the raw inputs and storage for the jobs' output tables."""
