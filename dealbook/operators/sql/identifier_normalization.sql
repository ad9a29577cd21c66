-- Latin column identifier of every catalogue field: entity prefix + '_' + name, Cyrillic
-- transliterated (a capital gives a capitalised result), spaces to '_', other non-word characters removed.
WITH c AS (
    SELECT DISTINCT ON (branch, entity, id) branch, entity, id,
           CASE entity WHEN 'leads' THEN 'lead' WHEN 'contacts' THEN 'contact' WHEN 'companies' THEN 'company' END
             || '_' || name AS prefixed
    FROM field_catalogue
)
SELECT branch, entity, id AS field_id,
       regexp_replace(replace(translate(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(prefixed, 'Ж', 'Zh'), 'ж', 'zh'), 'Ц', 'Ts'), 'ц', 'ts'), 'Ч', 'Ch'), 'ч', 'ch'), 'Ш', 'Sh'), 'ш', 'sh'), 'Щ', 'Sch'), 'щ', 'sch'), 'Ю', 'Ju'), 'ю', 'ju'), 'Я', 'Ja'), 'я', 'ja'), 'абвгдезийклмнопрстуфхыёэАБВГДЕЗИЙКЛМНОПРСТУФХЫЁЭъьЪЬ', 'abvgdezijklmnoprstufhyeeABVGDEZIJKLMNOPRSTUFHYEE'), ' ', '_'), '[^\p{L}\p{Nd}_]', '', 'g') AS column_name
FROM c
