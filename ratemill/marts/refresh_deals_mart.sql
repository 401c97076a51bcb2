WITH old_mart AS ${deals_mart},
new_mart AS (WITH rates_current AS ${stored_and_queued_ticks} FROM ${deals_mart})
SELECT *, 'removed' AS outcome FROM (FROM old_mart EXCEPT ALL FROM new_mart)
UNION ALL
SELECT *, 'added' FROM (FROM new_mart EXCEPT ALL FROM old_mart)
