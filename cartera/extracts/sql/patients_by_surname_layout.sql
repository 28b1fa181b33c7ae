SELECT *, upper(nullif(surname, '')) AS surname_upper FROM patient
