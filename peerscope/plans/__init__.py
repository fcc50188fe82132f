"""Marts, report queries, audits and the refresh job, as DataFrame plans."""
