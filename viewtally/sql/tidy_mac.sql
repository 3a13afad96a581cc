translate(replace(replace(mac, ':', ''), ' ', ''), {{to_upper_case}})
