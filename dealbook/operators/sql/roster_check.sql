-- Flags per roster line: unknown manager name, never in the history, repeated line, no plan.
SELECT line_no, "user", clinic,
       "user" IN (SELECT name FROM crm_users) AS known_user,
       "user" IN (SELECT responsible_user FROM snapshot_history WHERE responsible_user IS NOT NULL) AS in_history,
       EXISTS (SELECT 1 FROM roster r2 WHERE r2.clinic = roster.clinic AND r2."user" = roster."user" AND r2.line_no < roster.line_no) AS repeated,
       monthly_plan IS NULL OR monthly_plan = 0 AS no_plan
FROM roster
