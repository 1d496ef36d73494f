"""The vendor purge: worklist, key sets, cascade, runs, audits and reports."""
