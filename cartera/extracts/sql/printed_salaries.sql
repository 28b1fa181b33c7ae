SELECT doctor_id,
       concat('$', if(abs(base_salary) > 99999999, repeat('#', 11),
                      lpad(format('{:t.}', base_salary), 11, ' '))) AS salary
FROM doctor
