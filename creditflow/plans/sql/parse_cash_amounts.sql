SELECT voucher, @_cash_amount{inflow} AS inflow, @_cash_amount{outflow} AS outflow FROM cash_rows
