WITH type_name (type_code, description) AS (
    VALUES ('A', 'Casa'), ('B', 'Departamento'), ('C', 'Local'),
           ('D', 'Parcela sin casa'), ('E', 'Parcela con casa')
)
SELECT property_id, type_code, description FROM rental_property LEFT JOIN type_name USING (type_code)
