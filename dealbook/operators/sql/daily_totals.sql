-- Report figures per roster manager and segment for 2024-03-29, from the snapshot history.
SELECT responsible_user, lead_PervichkaVtorichka AS segment,
       MAX(leads_count) AS leads, MAX(leads_with_summa) AS sales, MAX(conversion) AS conversion,
       SUM(oplata_summa) AS revenue, SUM(oplata_credit_summa) AS planned
FROM snapshot_history
WHERE date = DATE '2024-03-29' AND responsible_user IN (SELECT "user" FROM roster)
GROUP BY ALL
