SELECT debtor_id, surname, 'SIN INFORMACION' AS phone FROM debtor
