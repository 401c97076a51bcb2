SELECT * FROM ${deals_mart} WHERE currency_name IS NOT NULL AND profit_fact IS NOT NULL
