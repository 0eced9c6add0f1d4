SELECT * FROM market_index
