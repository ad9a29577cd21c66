-- Report figures for every day of the history, per roster manager and segment.
SELECT date, responsible_user, lead_PervichkaVtorichka AS segment,
       MAX(leads_count) AS leads, MAX(leads_with_summa) AS sales, MAX(conversion) AS conversion,
       SUM(oplata_summa) AS revenue, SUM(oplata_credit_summa) AS planned
FROM snapshot_history
WHERE responsible_user IN (SELECT "user" FROM roster)
GROUP BY ALL
