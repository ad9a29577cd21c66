-- One chat id per clinic (its first line) and the last plan per clinic and manager.
WITH chat AS (SELECT clinic, arg_min(chat_id, line_no) AS chat_id FROM roster GROUP BY clinic),
plan AS (SELECT clinic, "user", arg_max(monthly_plan, line_no) AS monthly_plan FROM roster GROUP BY ALL)
SELECT plan.clinic, plan."user", chat.chat_id, plan.monthly_plan FROM plan JOIN chat USING (clinic)
