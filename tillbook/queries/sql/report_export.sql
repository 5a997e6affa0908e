SELECT section, row_count FROM ${reconciliation_run}
