"""Load source data from both publishers into the target tables and write the audit logs for each load."""
