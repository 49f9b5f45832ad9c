"""The model layer: staged, silver and gold tables, alerts, reports and checks.

Each builder is a function from DataFrames to a DataFrame; composing them yields one
Catalyst plan per answer. Jobs in `sensorlake.jobs` bind them to input folders.
"""
