"""Data quality: declarative rules, quarantine tables and source data audits."""
