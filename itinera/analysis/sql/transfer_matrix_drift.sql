SELECT date, start_id, sum(abs(coalesce(share, 0) - coalesce(earlier, 0))) / 2 AS drift,
    count(*) FILTER (earlier IS NULL) AS n_new, count(*) FILTER (share IS NULL) AS n_gone
FROM day_shares
FULL JOIN (SELECT date + 7 AS date, start_id, end_id, share AS earlier FROM day_shares) USING (date, start_id, end_id)
GROUP BY date, start_id HAVING count(share) > 0 AND count(earlier) > 0
