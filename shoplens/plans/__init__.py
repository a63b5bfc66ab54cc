"""Whole jobs: feed jobs over raw landed lines, combined reports, incremental
merges, and :mod:`shoplens.plans.runners`, which runs every analysis over a folder
of shop tables."""
