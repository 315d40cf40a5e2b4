"""Warehouse jobs and reports.

Functions named ``build_*``, ``count_*`` and the like take DataFrames and
return DataFrames; functions ending in ``_job`` take ``(spark, data_dir)``,
read the input tables of that folder and run the whole job.
"""
