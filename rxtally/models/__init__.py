"""Statistical models of prices, reverts, demand and pharmacies.

Claims are pre-aggregated by pharmacy and drug, and fitted parameters are kept in DataFrames. Only a few
scalars are collected to the driver. All functions expect validated rows.
"""
