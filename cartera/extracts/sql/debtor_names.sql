SELECT debtor_id, concat(given_name, ' ', surname, ' ', second_surname) AS debtor_name FROM debtor
