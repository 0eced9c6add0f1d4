SELECT * FROM s_contracts
