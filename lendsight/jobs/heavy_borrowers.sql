-- Label rows whose masked November total is above 8.
SELECT uid, month, loan_sum FROM t_loan_sum WHERE loan_sum > 8 AND NOT isnan(loan_sum)
