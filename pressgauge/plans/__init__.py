"""Analyses that transform article DataFrames and word lists into result DataFrames."""
