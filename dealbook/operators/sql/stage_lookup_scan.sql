-- One row per pipeline and embedded status.
WITH s AS (SELECT branch, id AS pipeline_id, name AS pipeline_name, unnest(_embedded.statuses) AS st FROM pipelines)
SELECT branch, pipeline_id, pipeline_name, st.id AS status_id, st.name AS status_name, st.sort AS sort FROM s
