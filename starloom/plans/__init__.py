"""Dimensional models, loads and reports composed from the operators.

Every ``run_*`` function takes a Spark session and the folder holding the
input tables and returns a DataFrame; jobs that write tables write them to a
fresh folder under the cluster's shared checkpoint folder.
"""
