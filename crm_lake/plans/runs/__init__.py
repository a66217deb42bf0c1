"""Run reports and sync state audits."""
