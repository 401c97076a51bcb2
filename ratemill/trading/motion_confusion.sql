SELECT currency_name, coalesce(d.motion_predicted, 'no forecast') AS motion_predicted,
       count(*) FILTER (motion_fact = 'up') AS n_up,
       count(*) FILTER (motion_fact = 'down') AS n_down,
       count(*) FILTER (motion_fact = 'no motion') AS n_no_motion,
       count(*) FILTER (motion_fact = d.motion_predicted) / nullif(count(d.motion_predicted), 0)
           AS hit_rate,
       CAST(sum(profit_fact) AS DECIMAL(30, 2)) AS profit_fact
FROM ${deals_mart} d
WHERE currency_name IS NOT NULL AND motion_fact IS NOT NULL
GROUP BY currency_name, d.motion_predicted
