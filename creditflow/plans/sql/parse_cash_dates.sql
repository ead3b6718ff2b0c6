SELECT voucher, issued_text, @_cash_date{issued_text} AS issued_on FROM cash_rows
