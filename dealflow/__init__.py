"""dealflow: CRM extract analytics on Spark DataFrames.

Landed API pages become typed entity tables with UTC times; the entity tables
feed a monthly scorecard of completed activities and of deals created, won and
lost per organization and owner, plus deal, activity, lead and data-quality
reports; snapshots are published as Parquet and spreadsheet-ready CSV.
"""
