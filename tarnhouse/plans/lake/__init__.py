"""Flight data lake: partitioned CSV exports, external tables over them, the market mart, audits and maintenance."""
