"""Load, reconcile and compare greenhouse gas emissions data from two publishers on Apache Spark.

Publisher ``cw`` reports megatons in paginated JSON responses; publisher ``fao`` reports kilotons in
CSV exports. See the README for the jobs and how to run them.
"""
