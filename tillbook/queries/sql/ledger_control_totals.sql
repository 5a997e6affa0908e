SELECT * EXCLUDE rejected FROM ${ledger_build}
