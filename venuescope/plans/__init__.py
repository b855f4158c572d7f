"""The pipeline layers: staging, resolution, rollups, marts, search and reports.

Each function maps DataFrames to a DataFrame and stays lazy, so Catalyst
optimises across layer borders (pruned columns, pushed filters, reused
exchanges). Materialisation happens only in the load and refresh jobs.
"""
