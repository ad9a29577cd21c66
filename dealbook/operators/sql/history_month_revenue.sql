-- Month revenue per roster manager for every calendar month of the history.
SELECT date_trunc('month', date)::DATE AS month, responsible_user,
       CASE WHEN SUM(oplata_summa) IS NULL AND MAX(oplata_credit_summa) IS NULL THEN NULL
            ELSE COALESCE(SUM(oplata_summa), 0) + COALESCE(MAX(oplata_credit_summa), 0) END AS month_revenue
FROM snapshot_history
WHERE responsible_user IN (SELECT "user" FROM roster)
GROUP BY ALL
