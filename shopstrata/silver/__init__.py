"""Silver layer: one cleaned, typed row per entity or event.

``clean_*`` functions depend only on their own source and feed the downstream layers.
``flag_*`` functions add ``dq_flags`` and any columns that require other tables. Data quality flags
never filter out rows.
"""
