SELECT card_id,
       if(abs(credit_limit) > 99999999, repeat('#', 11), lpad(format('{:t.}', credit_limit), 11, ' '))
           AS credit_limit
FROM card
