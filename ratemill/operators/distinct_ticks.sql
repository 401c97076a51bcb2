SELECT currency, datetime, max(rate) AS rate FROM ${priced_ticks} GROUP BY ALL
