SELECT product_id, product_name, brand, category, list_price, weight_g, length_cm, height_cm, width_cm,
    concat_ws(',',
        CASE WHEN category_name IS NULL THEN 'missing_category'
            WHEN category_english IS NULL THEN 'untranslated_category' END,
        CASE WHEN coalesce(list_price, 0) <= 0 THEN 'bad_price' END,
        CASE WHEN weight_g > 0 AND length_cm > 0 AND height_cm > 0 AND width_cm > 0 THEN NULL
            ELSE 'bad_measures' END) AS dq_flags
FROM ${current_products}
