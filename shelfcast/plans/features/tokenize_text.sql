WITH split AS (
    SELECT entry_id,
           string_split_regex(concat_ws(' ', product, category, sub_category, supplier, storage_recommendation),
                              '[\pZ\t-\r\x{85}]') AS pieces
    FROM inventory_log
)
SELECT entry_id, [piece FOR piece IN pieces IF piece <> ''] AS tokens, len(tokens)::INT AS token_count
FROM split
