WITH f AS (@_fixed)
SELECT loan_id, instalment_no, principal_fixed, instalment_fixed, fixed FROM f
