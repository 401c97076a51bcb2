SELECT date_hour, currency_name,
       CAST(-position * coalesce(rate_fact, 0) AS DECIMAL(20, 2)) AS next_amount_rub,
       position AS next_amount_cur,
       CAST(-prev.position * coalesce(prev.rate_fact, 0) AS DECIMAL(20, 2)) AS prev_input_rub,
       prev.position AS prev_input_cur,
       CAST(prev.position * rate_fact AS DECIMAL(20, 2)) AS prev_output_rub,
       -prev.position AS prev_output_cur
FROM ${deal_book}
