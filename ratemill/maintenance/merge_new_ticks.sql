WITH kept AS (
    SELECT currency, datetime, max(rate) AS old_rate
    FROM rates_current
    WHERE currency IS NOT NULL AND datetime IS NOT NULL
    GROUP BY ALL
), arrived AS (
    SELECT currency, datetime, first(rate ORDER BY msg_offset DESC, rate DESC) AS new_rate
    FROM ${queued_ticks}
    GROUP BY ALL
)
SELECT currency, datetime, coalesce(new_rate, old_rate) AS rate,
       CASE WHEN kept.currency IS NULL THEN 'inserted'
            WHEN rate IS DISTINCT FROM old_rate THEN 'updated' ELSE 'kept' END AS outcome
FROM kept FULL JOIN arrived USING (currency, datetime)
