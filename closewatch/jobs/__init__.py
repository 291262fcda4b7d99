"""Batch jobs. Each reads feeds and tables, writes to a `Warehouse`, and returns what it wrote.

Invalid input never fails a job: it is quarantined in the warehouse's reports. Any other failure
raises. Loads are idempotent and can be rerun after an interruption at any point.
"""
