SELECT DISTINCT loan_id, instalment_no, loaded_at, capital_paid FROM ledger
