-- Catalogue fields with entity-prefixed name, upper-cased type and 0-based position by sort.
WITH c AS (SELECT DISTINCT ON (branch, entity, id) * FROM field_catalogue)
SELECT branch, entity, id AS field_id,
       CASE entity WHEN 'leads' THEN 'lead' WHEN 'contacts' THEN 'contact' WHEN 'companies' THEN 'company' END
         || '_' || name AS prefixed_name,
       upper(type) AS field_type,
       CAST(row_number() OVER (PARTITION BY branch, entity ORDER BY sort, id) - 1 AS INTEGER) AS position
FROM c
