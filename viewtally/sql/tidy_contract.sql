translate(translate(trim(contract, ' ' || chr(9)), '０１２３４５６７８９', '0123456789'), {{to_upper_case}})
