SELECT DISTINCT currency FROM dim_currency WHERE NOT is_basic AND currency IS NOT NULL
