"""Multi-step plans: the derivation graph from raw tables to marts, the jobs
behind each report, and the mart build and refresh entry points."""
